SELECT city, district, amenity_id, amenity_name, amenity_category,
       count(*) AS n_posts, count(*) FILTER (is_tagged) AS n_tagged, n_tagged / n_posts AS share
FROM post_amenity_flags
WHERE district IS NOT NULL
GROUP BY city, district, amenity_id, amenity_name, amenity_category
