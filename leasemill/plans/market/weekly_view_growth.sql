WITH readings AS (
    SELECT *, try_cast(regexp_replace(view_count, '[. ]', '', 'g') AS BIGINT) AS value
    FROM raw_listings
    WHERE posting_id IS NOT NULL AND regexp_full_match(regexp_replace(view_count, '[. ]', '', 'g'), '[0-9]{1,9}')
),
steps AS (
    SELECT *, value - lag(value) OVER (PARTITION BY posting_id ORDER BY scraped_at, ingest_seq) AS step FROM readings
)
SELECT date_trunc('week', scraped_at)::DATE AS week_start, type_of_listing,
       sum(if(step < 0, value, step))::BIGINT AS views_gained,
       count(DISTINCT posting_id) AS n_postings,
       count(*) FILTER (step < 0) AS n_resets
FROM steps
WHERE step IS NOT NULL
GROUP BY ALL
