WITH flags AS (
    UNPIVOT (SELECT 'loaded_houses' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM loaded_houses)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
    UNION ALL
    UNPIVOT (SELECT 'loaded_amenities' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM loaded_amenities)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
    UNION ALL
    UNPIVOT (SELECT 'loaded_posts' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM loaded_posts)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
    UNION ALL
    UNPIVOT (SELECT 'loaded_post_amenities' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
             FROM loaded_post_amenities)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
)
SELECT table_name, name AS column_name, n_rows, n_rows - value AS n_nulls
FROM flags
