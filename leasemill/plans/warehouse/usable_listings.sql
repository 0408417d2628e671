WITH kept AS (
    SELECT *,
           regexp_extract_all(
               replace(coalesce(street, string_split(address, ',')[1]), 'Đường', ''),
               '[^\pZ\t-\r\x1c-\x1f\x85]+') AS street_words
    FROM listing_store_upsert
    WHERE district IS NOT NULL AND ward IS NOT NULL AND poster IS NOT NULL
)
SELECT posting_id AS post_id, title, address,
       CASE WHEN street_words IS NOT NULL
            THEN coalesce(array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN street_words], ' '), '')
       END AS street,
       replace(replace(ward, 'Phường', ''), 'Xã', '') AS ward,
       replace(replace(district, 'Quận', ''), 'Huyện', '') AS district,
       city,
       try_cast(regexp_extract(rental_price, '[0-9]+') AS INT)::BIGINT * 1000000 AS rental_price,
       try_cast(regexp_extract(room_area, '[0-9]+') AS INT) AS room_area,
       try_cast(regexp_extract(bedrooms, '[0-9]+') AS INT) AS num_bedrooms,
       try_cast(regexp_extract(toilets, '[0-9]+') AS INT) AS num_toilets,
       poster, posting_date AS publish_date, type_of_listing AS type_listing, view_count AS views,
       description AS content, first_seq
FROM kept
