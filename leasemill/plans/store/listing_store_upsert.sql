SELECT * EXCLUDE (ingest_seq, scraped_at),
       min(ingest_seq) OVER (PARTITION BY posting_id) AS first_seq,
       ingest_seq AS last_seq
FROM raw_listings
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY posting_id)
