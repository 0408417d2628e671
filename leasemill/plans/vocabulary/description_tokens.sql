WITH texts AS (
    SELECT ingest_seq, lower(coalesce(array_to_string(description, ' '), '')) AS text,
           (FROM stop_word_list) AS stop_words
    FROM raw_listings
)
SELECT ingest_seq,
       CASE WHEN regexp_full_match(text, '[ \t-\r]+') THEN []
            ELSE string_split_regex(regexp_replace(text, '[ \t-\r]+$', ''), '[ \t-\r]') END AS words,
       list_filter(words, lambda word: NOT list_contains(stop_words, word)) AS filtered_words
FROM texts
