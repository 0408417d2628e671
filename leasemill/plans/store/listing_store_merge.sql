SELECT fresh.* EXCLUDE (first_seq, last_seq), if(known.last_seq IS NULL, 'inserted', 'updated') AS action
FROM listing_store_upsert AS fresh
LEFT JOIN collection_listings AS known ON fresh.posting_id IS NOT DISTINCT FROM known.posting_id
UNION ALL
SELECT known.* EXCLUDE (first_seq, last_seq), 'kept'
FROM collection_listings AS known
ANTI JOIN listing_store_upsert AS fresh ON fresh.posting_id IS NOT DISTINCT FROM known.posting_id
