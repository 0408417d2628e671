WITH accepted AS (
    SELECT ingest_seq, posting_id, scraped_at,
           try_cast(regexp_extract(rental_price, '[0-9]+') AS INT)::BIGINT * 1000000 AS rent
    FROM raw_listings
    WHERE posting_id IS NOT NULL AND rent IS NOT NULL
    QUALIFY coalesce(scraped_at > max(scraped_at) OVER (
        PARTITION BY posting_id ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT ingest_seq, posting_id, scraped_at,
       lag(rent) OVER (PARTITION BY posting_id ORDER BY ingest_seq) AS old_rent, rent AS new_rent
FROM accepted
QUALIFY old_rent <> new_rent
