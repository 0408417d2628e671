WITH orphans AS (
    SELECT 'loaded_posts' AS table_name, 'house_id' AS column_name, house_id AS missing_key
    FROM loaded_posts ANTI JOIN loaded_houses USING (house_id)
    UNION ALL
    SELECT 'loaded_post_amenities', 'post_id', post_id
    FROM loaded_post_amenities ANTI JOIN loaded_posts USING (post_id)
    UNION ALL
    SELECT 'loaded_post_amenities', 'amenity_id', amenity_id
    FROM loaded_post_amenities ANTI JOIN loaded_amenities USING (amenity_id)
)
SELECT *, count(*) AS n_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
