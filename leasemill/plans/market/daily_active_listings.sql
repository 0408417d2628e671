WITH postings AS (
    SELECT arg_max_null(city, ingest_seq) AS city, min(scraped_at)::DATE AS first_day, max(scraped_at)::DATE AS last_day
    FROM raw_listings
    WHERE posting_id IS NOT NULL
    GROUP BY posting_id
),
calendar AS (
    SELECT city, unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS market_date
    FROM postings
    GROUP BY city
)
SELECT calendar.city, market_date, count(first_day) AS n_active,
       count(*) FILTER (first_day = market_date) AS n_new,
       count(*) FILTER (last_day = market_date) AS n_last_seen
FROM calendar
LEFT JOIN postings
  ON postings.city IS NOT DISTINCT FROM calendar.city AND market_date BETWEEN first_day AND last_day
GROUP BY calendar.city, market_date
