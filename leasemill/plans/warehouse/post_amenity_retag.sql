WITH posts AS (
    SELECT DISTINCT post_id,
           list_filter(string_split_regex(regexp_replace(lower(content), '[ \t-\r]+$', ''), '[ \t-\r]'),
                       lambda word: NOT list_contains(stop_words, word)) AS words
    FROM (SELECT *, (FROM stop_word_list) AS stop_words FROM loaded_posts WHERE post_id IS NOT NULL)
),
trigrams AS (
    SELECT post_id, unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS gram
    FROM posts
),
wanted AS (SELECT DISTINCT post_id, amenity_name FROM trigrams JOIN amenity_keywords ON contains(gram, amenity_name)),
loaded AS (SELECT DISTINCT post_id, amenity_name FROM loaded_post_amenities)
SELECT post_id, amenity_name,
       CASE WHEN loaded.post_id IS NULL THEN 'add' WHEN wanted.post_id IS NULL THEN 'remove' ELSE 'keep' END AS action
FROM wanted
FULL JOIN loaded USING (post_id, amenity_name)
