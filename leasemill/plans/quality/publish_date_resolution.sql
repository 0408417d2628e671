WITH dated AS (
    SELECT *, trim(posting_date, ' ') AS text,
           CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
                THEN try_strptime(text, '%d/%m/%Y')::DATE END AS written,
           CASE text WHEN 'Hôm nay' THEN 0 WHEN 'Hôm qua' THEN 1
                ELSE try_cast(regexp_extract(text, '^([0-9]{1,3}) ngày trước$', 1) AS INT) END AS days_ago
    FROM raw_listings
)
SELECT ingest_seq, posting_id, coalesce(written, scraped_at::DATE - days_ago) AS publish_date,
       CASE WHEN written IS NOT NULL THEN 'absolute'
            WHEN days_ago IS NOT NULL THEN 'relative'
            WHEN coalesce(text, '') = '' THEN 'missing'
            ELSE 'invalid' END AS date_kind
FROM dated
