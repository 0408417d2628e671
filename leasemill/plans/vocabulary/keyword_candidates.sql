WITH shares AS (
    SELECT *, n_occurrences / sum(n_occurrences) OVER (PARTITION BY n) AS share FROM description_ngram_counts
)
SELECT pair.gram AS phrase, pair.n_postings, pair.share / (a.share * b.share) AS lift
FROM shares AS pair
JOIN shares AS a ON a.n = 1 AND a.gram = split_part(pair.gram, ' ', 1)
JOIN shares AS b ON b.n = 1 AND b.gram = split_part(pair.gram, ' ', 2)
ANTI JOIN amenity_keywords ON contains(pair.gram, amenity_name)
WHERE pair.n = 2 AND pair.n_postings >= 5 AND regexp_full_match(pair.gram, '\pL+ \pL+') AND lift >= 10
