-- with collection_listings in place of listing_store_upsert
SELECT * FROM post_overview
