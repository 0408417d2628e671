WITH counts AS (
    SELECT field, value, count(*) AS n
    FROM (SELECT * EXCLUDE (ingest_seq, scraped_at, description) FROM raw_listings)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))
    GROUP BY field, value
)
SELECT field,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_nulls,
       coalesce(sum(n) FILTER (regexp_full_match(value, '[ \t-\r]*')), 0)::BIGINT AS n_blank,
       count(value) AS n_distinct,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY field
