SELECT n, gram, count(*) AS n_occurrences, count(DISTINCT posting_id) AS n_postings
FROM listing_store_upsert
JOIN description_grams ON ingest_seq = last_seq
WHERE posting_id IS NOT NULL
GROUP BY n, gram
