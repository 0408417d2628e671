WITH RECURSIVE places AS (
    SELECT DISTINCT posting_id, city, lower(address) AS address
    FROM raw_listings
    WHERE posting_id IS NOT NULL AND regexp_matches(address, '^[0-9]')
),
links AS (SELECT DISTINCT a.posting_id AS a, b.posting_id AS b FROM places AS a JOIN places AS b USING (city, address)),
reach AS (
    SELECT DISTINCT posting_id, posting_id AS other FROM raw_listings WHERE posting_id IS NOT NULL
    UNION
    SELECT posting_id, b FROM reach JOIN links ON a = other
)
SELECT posting_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY posting_id
