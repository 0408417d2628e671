WITH visits AS (
    SELECT *, [title, address, rental_price, room_area, type_of_listing] AS seen,
           seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY posting_id ORDER BY scraped_at, ingest_seq) AS starts
    FROM raw_listings
    WHERE posting_id IS NOT NULL
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY posting_id ORDER BY scraped_at, ingest_seq))::INT AS version_no
    FROM visits
)
SELECT posting_id, version_no, title, address, rental_price, room_area, type_of_listing,
       min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY posting_id ORDER BY version_no) AS valid_to,
       count(*) AS n_scrapes
FROM numbered
GROUP BY posting_id, version_no, title, address, rental_price, room_area, type_of_listing
