SELECT posting_id, last_seq,
       concat_ws(',', if(district IS NULL, 'district', NULL), if(ward IS NULL, 'ward', NULL),
                 if(poster IS NULL, 'poster', NULL)) AS missing_fields,
       (SELECT max(ingest_seq)
        FROM raw_listings AS visit
        WHERE visit.posting_id IS NOT DISTINCT FROM latest.posting_id
          AND visit.district IS NOT NULL AND visit.ward IS NOT NULL AND visit.poster IS NOT NULL) AS last_complete_seq
FROM listing_store_upsert AS latest
WHERE missing_fields <> ''
