WITH offers AS (
    SELECT ingest_seq, posting_id, city, replace(replace(district, 'Quận', ''), 'Huyện', '') AS district,
           try_cast(regexp_extract(rental_price, '[0-9]+') AS INT)::BIGINT * 1000000 AS rent,
           try_cast(regexp_extract(room_area, '[0-9]+') AS INT) AS area
    FROM raw_listings
    WHERE posting_id IS NOT NULL
)
SELECT ingest_seq, posting_id, city, district, rent / area AS rent_per_m2, district_median
FROM offers
JOIN district_benchmarks USING (city, district)
WHERE rent > 0 AND area > 0 AND rent / area < district_median / 2
