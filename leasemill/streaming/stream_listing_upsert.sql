SELECT * FROM listing_store_upsert
