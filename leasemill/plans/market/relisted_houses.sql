SELECT house_id, address, city, count(*) AS n_posts, count(DISTINCT poster) AS n_posters,
       min(rental_price) FILTER (rental_price > 0) AS min_rent,
       max(rental_price) FILTER (rental_price > 0) AS max_rent,
       first(post_id ORDER BY rental_price, post_id) FILTER (rental_price > 0) AS cheapest_post_id
FROM post_wide_table
WHERE post_id IS NOT NULL AND house_id IS NOT NULL
GROUP BY house_id, address, city
HAVING n_posts > 1
