WITH numbers AS (
    SELECT try_cast(regexp_extract(url, '^https://rent\.example/list/\?page=([1-9][0-9]{0,8})$', 1) AS BIGINT) AS n
    FROM site_pages
),
expected AS (
    SELECT unnest(generate_series(1, coalesce(max(n), 1))) AS page_no FROM numbers
)
SELECT page_no, 'https://rent.example/list/?page=' || page_no AS url,
       count(page_id) AS n_fetches,
       count(*) FILTER (http_status = 200) AS n_ok,
       max(fetched_at) FILTER (http_status = 200) AS last_ok_at
FROM expected
LEFT JOIN site_pages ON site_pages.url = 'https://rent.example/list/?page=' || page_no
GROUP BY page_no
