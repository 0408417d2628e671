WITH key_values AS (
    SELECT 'loaded_houses' AS table_name, [house_id] AS parts FROM loaded_houses
    UNION ALL SELECT 'loaded_amenities', [amenity_id] FROM loaded_amenities
    UNION ALL SELECT 'loaded_posts', [post_id] FROM loaded_posts
    UNION ALL SELECT 'loaded_post_amenities', [post_id, amenity_id] FROM loaded_post_amenities
)
SELECT table_name, parts[1] AS key_1, parts[2] AS key_2,
       if(list_count(parts) < len(parts), 'null_key', 'duplicate') AS violation, count(*) AS n_rows
FROM key_values
GROUP BY table_name, parts
HAVING n_rows > 1 OR violation = 'null_key'
