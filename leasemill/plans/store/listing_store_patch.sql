WITH visits AS (
    SELECT * EXCLUDE (scraped_at) REPLACE (CASE WHEN len(description) > 0 THEN description END AS description)
    FROM raw_listings
    WHERE posting_id IS NOT NULL
),
-- arg_max skips null values.
patched AS (
    SELECT posting_id, arg_max(COLUMNS(* EXCLUDE (posting_id, ingest_seq)), ingest_seq)
    FROM visits
    GROUP BY posting_id
),
last_visits AS (
    SELECT posting_id, list_count([UNPACK(COLUMNS(* EXCLUDE (ingest_seq))::VARCHAR)]) AS n_found
    FROM visits
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY posting_id)
)
SELECT patched.*, (list_count([UNPACK(COLUMNS(patched.*)::VARCHAR)]) - n_found)::INT AS n_recovered
FROM patched
JOIN last_visits USING (posting_id)
