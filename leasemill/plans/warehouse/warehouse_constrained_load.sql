WITH houses AS (
    SELECT house_id,
           CASE WHEN list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 9 THEN 'null_value'
                WHEN row_number() OVER (PARTITION BY house_id) > 1 THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM loaded_houses
),
amenities AS (
    SELECT amenity_id,
           CASE WHEN list_count([amenity_id, amenity_name, amenity_category]) < 3 THEN 'null_value'
                WHEN row_number() OVER (PARTITION BY amenity_id) > 1 THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM loaded_amenities
),
posts AS (
    SELECT post_id,
           CASE WHEN list_count(cells) < 8 THEN 'null_value'
                WHEN rental_price NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
                WHEN house_id NOT IN (SELECT house_id FROM houses WHERE outcome = 'accepted') THEN 'orphan'
                WHEN row_number() OVER (PARTITION BY post_id) > 1 THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM loaded_posts)
),
tags AS (
    SELECT CASE WHEN list_count([post_id, amenity_id, amenity_name]) < 3 THEN 'null_value'
                WHEN post_id NOT IN (SELECT post_id FROM posts WHERE outcome = 'accepted')
                  OR amenity_id NOT IN (SELECT amenity_id FROM amenities WHERE outcome = 'accepted') THEN 'orphan'
                WHEN row_number() OVER (PARTITION BY post_id, amenity_id) > 1 THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM loaded_post_amenities
)
SELECT table_name, outcome, count(*) AS n_rows
FROM (SELECT 'house' AS table_name, outcome FROM houses
      UNION ALL SELECT 'amenity', outcome FROM amenities
      UNION ALL SELECT 'post', outcome FROM posts
      UNION ALL SELECT 'post_amenity', outcome FROM tags)
GROUP BY ALL
