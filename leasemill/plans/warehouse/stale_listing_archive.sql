WITH stale AS (
    SELECT posting_id AS id
    FROM raw_listings
    GROUP BY posting_id
    HAVING max(scraped_at) < (SELECT max(scraped_at) FROM raw_listings) - INTERVAL 60 DAYS
), listed AS (
    SELECT 'store' AS table_name, posting_id AS key_1, NULL AS key_2 FROM listing_store_upsert
    UNION ALL
    SELECT 'post', post_id, NULL FROM post_wide_table
    UNION ALL
    SELECT 'post_amenity', post_id, amenity_id FROM post_amenity_bridge
), abandoned AS (
    SELECT address, num_bedrooms, num_toilets, room_area, city, district, ward, street FROM house_dimension
    EXCEPT
    SELECT address, num_bedrooms, num_toilets, room_area, city, district, ward, street
    FROM post_wide_table ANTI JOIN stale ON id IS NOT DISTINCT FROM post_id
)
SELECT *, if(EXISTS (FROM stale WHERE id IS NOT DISTINCT FROM key_1), 'archived', 'kept') AS outcome
FROM listed
UNION ALL
SELECT 'house', house_id, NULL,
       if(json_array(address, num_bedrooms, num_toilets, room_area, city, district, ward, street)
          IN (SELECT json_array(*COLUMNS(*)) FROM abandoned), 'archived', 'kept')
FROM house_dimension
