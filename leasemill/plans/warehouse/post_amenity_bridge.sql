WITH posts AS (
    SELECT post_id, regexp_replace(lower(array_to_string(content, ' ')), '[ \t-\r]+$', '') AS text,
           list_filter(string_split_regex(text, '[ \t-\r]'), lambda word: NOT list_contains(stop_words, word)) AS words
    FROM (SELECT *, (FROM stop_word_list) AS stop_words FROM usable_listings WHERE post_id IS NOT NULL)
),
trigrams AS (
    SELECT post_id, unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS gram
    FROM posts
)
SELECT DISTINCT post_id, amenity_id, amenity_name
FROM trigrams
JOIN amenity_keywords ON contains(gram, amenity_name)
