SELECT p.post_id, h.house_id, p.house_id IS NULL AS has_null_attribute
FROM post_wide_table AS p
JOIN house_dimension AS h
  ON [p.address, p.city, p.district, p.ward, p.street]
     IS NOT DISTINCT FROM [h.address, h.city, h.district, h.ward, h.street]
 AND [p.num_bedrooms, p.num_toilets, p.room_area] IS NOT DISTINCT FROM [h.num_bedrooms, h.num_toilets, h.room_area]
