SELECT city, district, median(rent_per_m2) AS district_median
FROM housed_posts
WHERE post_id IS NOT NULL AND city IS NOT NULL AND district IS NOT NULL
GROUP BY city, district
HAVING count(rent_per_m2) >= 5
