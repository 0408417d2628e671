SELECT *, CASE WHEN rental_price > 0 AND room_area > 0 THEN rental_price / room_area END AS rent_per_m2
FROM (SELECT DISTINCT * FROM loaded_posts)
JOIN (SELECT DISTINCT * FROM loaded_houses) USING (house_id)
