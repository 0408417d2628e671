WITH parts AS (
    SELECT ingest_seq,
           regexp_extract(lower(rental_price), '^ *([0-9.,]+) *(nghìn|triệu|tỷ|đ) *(/tháng)? *$',
                          ['number', 'unit']) AS p
    FROM raw_listings
)
SELECT ingest_seq,
       CASE WHEN p.unit = 'đ' AND regexp_full_match(replace(p.number, '.', ''), '[0-9]{1,12}')
            THEN replace(p.number, '.', '')::BIGINT
            WHEN p.unit <> 'đ' AND regexp_full_match(p.number, '[0-9]{1,6}([.,][0-9]{1,3})?')
            THEN (replace(p.number, ',', '.')::DECIMAL(24, 3)
                  * CASE p.unit WHEN 'nghìn' THEN 1000 WHEN 'triệu' THEN 1000000 ELSE 1000000000 END)::BIGINT
       END AS stated_rent
FROM parts
