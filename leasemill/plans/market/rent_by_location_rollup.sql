SELECT CASE grouping(city, district, ward) WHEN 0 THEN 'ward' WHEN 1 THEN 'district' WHEN 3 THEN 'city' ELSE 'all' END
           AS geo_level,
       city, district, ward, count(*) AS n_posts, count(DISTINCT house_id) AS n_houses,
       avg(rental_price) FILTER (rental_price > 0) AS mean_rent,
       median(rental_price::DOUBLE) FILTER (rental_price > 0) AS median_rent,
       median(rent_per_m2) AS median_rent_per_m2
FROM housed_posts
GROUP BY ROLLUP (city, district, ward)
HAVING n_posts > 0
