WITH all_rows AS (
    SELECT 'source' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM listing_store_upsert
    UNION ALL SELECT 'house', [UNPACK(COLUMNS(*)::VARCHAR)] FROM house_dimension
    UNION ALL SELECT 'amenity', [UNPACK(COLUMNS(*)::VARCHAR)] FROM amenity_keywords
    UNION ALL SELECT 'post', [UNPACK(COLUMNS(*)::VARCHAR)] FROM post_wide_table
    UNION ALL SELECT 'post_amenity', [UNPACK(COLUMNS(*)::VARCHAR)] FROM post_amenity_bridge
)
SELECT table_name, count(cells) AS n_rows, count(*) FILTER (list_count(cells) < len(cells)) AS n_incomplete
FROM (SELECT unnest(['source', 'house', 'amenity', 'post', 'post_amenity']) AS table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
