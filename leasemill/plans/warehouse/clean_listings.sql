SELECT * EXCLUDE (first_seq) REPLACE (
           last_value(num_bedrooms IGNORE NULLS) OVER (ORDER BY first_seq) AS num_bedrooms,
           last_value(num_toilets IGNORE NULLS) OVER (ORDER BY first_seq) AS num_toilets)
FROM usable_listings
