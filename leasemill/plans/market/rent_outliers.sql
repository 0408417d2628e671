SELECT post_id, city, district, rent_per_m2, district_median,
       if(rent_per_m2 > district_median, 'high', 'low') AS direction
FROM housed_posts
JOIN district_benchmarks USING (city, district)
WHERE post_id IS NOT NULL AND rent_per_m2 NOT BETWEEN district_median / 4 AND district_median * 4
