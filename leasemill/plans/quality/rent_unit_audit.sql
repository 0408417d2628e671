SELECT posting_id, rental_price AS price_text,
       try_cast(regexp_extract(rental_price, '[0-9]+') AS INT)::BIGINT * 1000000 AS simple_rent,
       stated_rent, simple_rent IS DISTINCT FROM stated_rent AS differs
FROM listing_store_upsert
JOIN stated_rents ON ingest_seq = last_seq
WHERE posting_id IS NOT NULL
