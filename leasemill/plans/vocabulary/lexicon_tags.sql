WITH entries AS (SELECT category, lower(unnest(phrases)) AS phrase FROM keyword_lexicon),
hits AS (
    SELECT *
    FROM (SELECT DISTINCT gram FROM description_grams WHERE n = 3)
    JOIN entries ON contains(gram, phrase) AND phrase <> ''
)
SELECT DISTINCT posting_id, category, phrase
FROM listing_store_upsert
JOIN description_grams ON ingest_seq = last_seq AND n = 3
JOIN hits USING (gram)
WHERE posting_id IS NOT NULL
