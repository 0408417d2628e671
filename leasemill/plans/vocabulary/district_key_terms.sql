WITH uses AS (
    SELECT city, district, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(content)), '\pL+'))) AS term
    FROM housed_posts
    WHERE city IS NOT NULL AND district IS NOT NULL
),
counts AS (
    SELECT city, district, term, count(*) AS n_posts,
           count(*) / sum(count(*)) OVER (PARTITION BY term) AS concentration
    FROM uses
    GROUP BY city, district, term
)
SELECT city, district,
       (row_number() OVER (PARTITION BY city, district ORDER BY concentration DESC, n_posts DESC, term))::INT
           AS term_rank,
       term, n_posts, concentration
FROM counts
WHERE n_posts >= 3
QUALIFY term_rank <= 10
