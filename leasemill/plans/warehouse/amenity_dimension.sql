SELECT amenity_keywords.*, count(post_id) AS n_posts
FROM amenity_keywords
LEFT JOIN post_amenity_bridge USING (amenity_id)
GROUP BY ALL
