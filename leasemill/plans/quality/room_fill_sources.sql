WITH cells AS (
    FROM (SELECT post_id, num_bedrooms, num_toilets, row_number() OVER (ORDER BY first_seq) AS place
          FROM usable_listings)
    UNPIVOT INCLUDE NULLS (value FOR field IN (num_bedrooms, num_toilets))
)
SELECT gap.post_id, gap.field, donor.value AS filled_value, donor.post_id AS source_post_id,
       gap.place - donor.place AS distance
FROM (FROM cells WHERE value IS NULL) AS gap
ASOF LEFT JOIN (FROM cells WHERE value IS NOT NULL) AS donor ON gap.field = donor.field AND gap.place > donor.place
