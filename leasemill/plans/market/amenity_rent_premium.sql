SELECT city, amenity_id, amenity_name,
       count(*) FILTER (is_tagged) AS n_with,
       count(*) FILTER (NOT is_tagged) AS n_without,
       median(rent_per_m2) FILTER (is_tagged) AS median_with,
       median(rent_per_m2) FILTER (NOT is_tagged) AS median_without,
       median_with / median_without AS premium
FROM post_amenity_flags
WHERE rent_per_m2 IS NOT NULL
GROUP BY city, amenity_id, amenity_name
HAVING n_with > 0
