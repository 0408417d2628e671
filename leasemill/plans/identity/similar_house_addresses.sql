WITH houses AS (
    SELECT DISTINCT house_id, city, district, ward, num_bedrooms, room_area, lower(address) AS text,
           split_part(lower(address), ' ', 1) AS house_number
    FROM loaded_houses
    WHERE address <> ''
),
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to one-byte ones.
pairs AS (
    SELECT a.house_id AS house_id_a, b.house_id AS house_id_b, a.text AS text_a, b.text AS text_b,
           array_to_string(list_distinct(string_split(a.text || b.text, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS one_byte
    FROM houses AS a
    JOIN houses AS b USING (city, district, ward, num_bedrooms, room_area, house_number)
    WHERE a.house_id < b.house_id
)
SELECT house_id_a, house_id_b,
       levenshtein(translate(text_a, alphabet, one_byte), translate(text_b, alphabet, one_byte))::INT AS distance
FROM pairs
WHERE distance <= 2
