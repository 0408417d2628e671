WITH posts AS (FROM housed_posts WHERE post_id IS NOT NULL AND room_area > 0)
SELECT own.post_id,
       (row_number() OVER (PARTITION BY own.post_id ORDER BY abs(own.room_area - other.room_area), other.post_id))::INT
           AS match_rank,
       other.post_id AS comparable_post_id,
       abs(own.room_area - other.room_area) AS area_gap,
       other.rental_price AS comparable_rent
FROM posts AS own
JOIN posts AS other USING (city, district, ward, num_bedrooms)
WHERE other.rental_price > 0 AND other.house_id <> own.house_id
QUALIFY match_rank <= 3
