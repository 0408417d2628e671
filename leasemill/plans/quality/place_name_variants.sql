WITH names AS (
    SELECT unnest([
        {'field': 'city', 'parent': '', 'spelling': city},
        {'field': 'district', 'parent': city, 'spelling': district},
        {'field': 'ward', 'parent': city || ' / ' || district, 'spelling': ward},
        {'field': 'street', 'parent': city || ' / ' || district, 'spelling': street}
    ], recursive := true)
    FROM raw_listings
), counts AS (
    SELECT field, spelling, count(*) AS n_records,
           trim(regexp_replace(replace(strip_accents(lower(parent)), 'đ', 'd'), '[\pZ\t-\r]+', ' ', 'g')) AS parent_place,
           trim(regexp_replace(lower(nfc_normalize(spelling)), '[\pZ\t-\r]+', ' ', 'g')) AS name
    FROM names
    WHERE spelling IS NOT NULL AND parent IS NOT NULL
    GROUP BY ALL
), places AS (
    SELECT *, replace(strip_accents(name), 'đ', 'd') AS bare,
           list(DISTINCT name) FILTER (name <> bare) OVER (PARTITION BY field, parent_place, bare) AS accented
    FROM counts
)
SELECT field, parent_place, spelling,
       first(spelling) OVER (
           PARTITION BY field, parent_place, if(len(accented) = 1, accented[1], name)
           ORDER BY name = bare, n_records DESC, spelling
       ) AS usual_spelling,
       n_records
FROM places
QUALIFY spelling <> usual_spelling
