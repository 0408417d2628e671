SELECT post_id, house_id, address, num_bedrooms, num_toilets, room_area, city, district, ward, street,
       rental_price, poster, coalesce(string_agg(amenity_id, ',' ORDER BY amenity_id), '') AS amenity_ids
FROM post_wide_table
LEFT JOIN post_amenity_bridge USING (post_id)
GROUP BY ALL
