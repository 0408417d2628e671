WITH posts AS (SELECT DISTINCT * FROM loaded_posts WHERE poster IS NOT NULL),
cities AS (
    SELECT poster, city, count(*) AS n, count(DISTINCT district) AS districts
    FROM housed_posts
    WHERE city IS NOT NULL AND district IS NOT NULL
    GROUP BY poster, city
),
reach AS (
    SELECT poster, sum(districts)::BIGINT AS districts, first(city ORDER BY n DESC, city) AS main_city
    FROM cities
    GROUP BY poster
)
SELECT poster, count(*) AS n_posts, count(DISTINCT house_id) AS n_houses,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       median(rental_price::DOUBLE) FILTER (rental_price > 0) AS median_rent,
       coalesce(districts, 0) AS n_districts, main_city,
       count(*) / (SELECT count(*) FROM posts) AS market_share
FROM posts
LEFT JOIN reach USING (poster)
GROUP BY poster, districts, main_city
