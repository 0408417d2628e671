SELECT address, num_bedrooms, num_toilets, room_area, city, district, ward, street,
       post_id, title, rental_price, poster, publish_date, type_listing, views, content, house_id,
       coalesce(array_to_string(content, ' '), '') AS content_str
FROM clean_listings
LEFT JOIN house_dimension USING (address, num_bedrooms, num_toilets, room_area, city, district, ward, street)
