WITH cells AS (
    SELECT post_id, city, district, rent_per_m2, unnest((SELECT list(amenity_id) FROM loaded_amenities)) AS amenity_id
    FROM housed_posts
    WHERE post_id IS NOT NULL AND city IS NOT NULL
)
SELECT *, (post_id, amenity_id) IN (SELECT (post_id, amenity_id) FROM loaded_post_amenities) AS is_tagged
FROM cells
JOIN loaded_amenities USING (amenity_id)
