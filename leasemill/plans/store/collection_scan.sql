WITH typed AS (
    SELECT *,
           json_type(object, ['Posting_id', 'Title', 'Address', 'City', 'District', 'Ward', 'Street',
                              'Rental_price', 'Room_area', 'Bedrooms', 'Toilets', 'poster', 'Posting_date',
                              'Type_of_listing', 'View']) AS text_types
    FROM document_objects
),
judged AS (
    SELECT line_no,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN len(list_filter(text_types, lambda t: t NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'NULL'))) > 0
                  OR json_type(object, 'Describe') NOT IN ('ARRAY', 'NULL')
                  OR len(list_filter(json_type(object, '$.Describe[*]'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) > 0
                THEN 'wrong_type'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN object END AS d
    FROM typed
)
SELECT line_no, status, d ->> 'Posting_id' AS posting_id, d ->> 'Title' AS title, d ->> 'Address' AS address,
       d ->> 'City' AS city, d ->> 'District' AS district, d ->> 'Ward' AS ward, d ->> 'Street' AS street,
       d ->> 'Rental_price' AS rental_price, d ->> 'Room_area' AS room_area, d ->> 'Bedrooms' AS bedrooms,
       d ->> 'Toilets' AS toilets, d ->> 'poster' AS poster, d ->> 'Posting_date' AS posting_date,
       d ->> 'Type_of_listing' AS type_of_listing, d ->> 'View' AS view_count,
       from_json(d -> 'Describe', '["VARCHAR"]') AS description
FROM judged
