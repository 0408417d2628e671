WITH texts AS (
    SELECT post_id,
           array_to_string(regexp_extract_all(lower(nfc_normalize(content_str)), '[\pL\p{Nd}]+'), ' ') AS words
    FROM post_wide_table
    WHERE post_id IS NOT NULL
),
by_words AS (
    SELECT post_id, amenity_name
    FROM texts
    JOIN amenity_keywords ON contains(' ' || words || ' ', ' ' || amenity_name || ' ')
),
verdicts AS (
    SELECT amenity_name, by_rule.post_id IS NOT NULL AS ruled, by_words.post_id IS NOT NULL AS worded
    FROM post_amenity_bridge AS by_rule
    FULL JOIN by_words USING (post_id, amenity_name)
)
SELECT amenity_name,
       count(*) FILTER (ruled AND worded) AS n_both,
       count(*) FILTER (ruled AND NOT worded) AS n_rule_only,
       count(*) FILTER (worded AND NOT ruled) AS n_words_only
FROM amenity_keywords
LEFT JOIN verdicts USING (amenity_name)
GROUP BY amenity_name
