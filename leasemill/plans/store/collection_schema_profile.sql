WITH objects AS (SELECT * FROM document_objects WHERE object IS NOT NULL),
entries AS (
    SELECT line_no, entry.key AS field, arg_max(entry.type, entry.id) AS kind
    FROM objects, json_each(object) AS entry
    GROUP BY ALL
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_docs,
       count(*) / (SELECT count(*) FROM objects) AS share
FROM entries
GROUP BY 1, 2
