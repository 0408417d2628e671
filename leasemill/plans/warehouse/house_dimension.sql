SELECT 'H' || (99 + row_number() OVER (
           ORDER BY city NULLS FIRST, district NULLS FIRST, ward NULLS FIRST, street NULLS FIRST,
                    address NULLS FIRST, num_bedrooms NULLS FIRST, num_toilets NULLS FIRST,
                    room_area NULLS FIRST)) AS house_id,
       *
FROM (SELECT DISTINCT address, num_bedrooms, num_toilets, room_area, city, district, ward, street
      FROM clean_listings)
