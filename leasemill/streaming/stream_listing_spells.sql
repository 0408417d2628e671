WITH sightings AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY posting_id ORDER BY scraped_at) + INTERVAL 14 DAYS
                  AS came_back
    FROM (SELECT DISTINCT posting_id, scraped_at FROM raw_listings WHERE posting_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (came_back) OVER (PARTITION BY posting_id ORDER BY scraped_at) AS spell FROM sightings
)
SELECT posting_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS n_sightings
FROM numbered
GROUP BY posting_id, spell
