SELECT scraped_at::DATE AS scrape_date, amenity_name, count(DISTINCT posting_id) AS n_postings
FROM raw_listings
JOIN description_grams USING (ingest_seq)
JOIN amenity_keywords ON contains(gram, amenity_name)
WHERE posting_id IS NOT NULL AND n = 3
GROUP BY ALL
