SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) - to_minutes(lead_time) AS window_start,
       count(*) AS n_fetches,
       count(*) FILTER (http_status = 200) AS n_ok,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS n_client_error,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (http_status IS NULL) AS n_no_response,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM (SELECT *, unnest([0, 10, 20]) AS lead_time FROM site_pages)
GROUP BY window_start
