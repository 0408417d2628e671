SELECT post_id,
       try_cast(regexp_extract(views, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INT) AS views,
       type_listing, rental_price, title, poster, content_str AS content, house_id
FROM post_wide_table
