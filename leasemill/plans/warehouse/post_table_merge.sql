WITH known AS (SELECT DISTINCT * FROM loaded_posts WHERE post_id IS NOT NULL),
links AS (
    SELECT post_id, min(house_id) AS house_id
    FROM clean_listings
    LEFT JOIN house_dimension_append
        USING (address, num_bedrooms, num_toilets, room_area, city, district, ward, street)
    GROUP BY post_id
),
fresh AS (
    SELECT p.* EXCLUDE (house_id), links.house_id FROM post_declared_table AS p JOIN links USING (post_id)
)
SELECT *, if(post_id IN (SELECT post_id FROM known), 'updated', 'inserted') AS action FROM fresh
UNION ALL
SELECT *, 'kept' FROM known ANTI JOIN fresh USING (post_id)
