SELECT city, district,
       (row_number() OVER (PARTITION BY city, district ORDER BY views DESC, post_id))::INT AS view_rank,
       post_id, views, rental_price,
       coalesce((SELECT string_agg(DISTINCT amenity_name, ',' ORDER BY amenity_name)
                 FROM loaded_post_amenities AS tag
                 WHERE tag.post_id = post.post_id), '') AS amenities
FROM housed_posts AS post
WHERE post_id IS NOT NULL AND views IS NOT NULL
QUALIFY view_rank <= 10
