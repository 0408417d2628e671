WITH RECURSIVE posts AS (SELECT DISTINCT * FROM loaded_posts WHERE poster <> ''),
posters AS (SELECT poster, count(*) AS n FROM posts GROUP BY poster),
links AS (SELECT DISTINCT a.poster AS a, b.poster AS b FROM posts AS a JOIN posts AS b USING (house_id)),
reach AS (
    SELECT poster, poster AS other FROM posters
    UNION
    SELECT poster, b FROM reach JOIN links ON a = other
)
SELECT reach.poster, min(other) AS network_id, count(*) AS n_posters, sum(n)::BIGINT AS n_posts
FROM reach
JOIN posters ON posters.poster = other
GROUP BY reach.poster
