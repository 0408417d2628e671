WITH RECURSIVE tags AS (SELECT DISTINCT post_id, amenity_id FROM loaded_post_amenities),
total AS (SELECT count(DISTINCT post_id) AS n FROM tags),
weighted AS (SELECT *, count(*) OVER (PARTITION BY amenity_id) / (FROM total) AS own_support FROM tags),
subsets AS (
    SELECT post_id, [amenity_id] AS members, own_support AS by_chance FROM weighted
    UNION ALL
    SELECT post_id, list_append(members, amenity_id), by_chance * own_support
    FROM subsets JOIN weighted USING (post_id)
    WHERE amenity_id > members[-1]
)
SELECT array_to_string(members, ',') AS amenity_ids, len(members)::INT AS set_size, count(*) AS n_posts,
       count(*) / (FROM total) AS support, count(*) / (FROM total) / min(by_chance) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members
HAVING 50 * count(*) >= (FROM total)
