SELECT DISTINCT *, false AS is_new FROM loaded_houses
UNION ALL
SELECT 'H' || ((SELECT coalesce(max(try_cast(regexp_extract(house_id, '^H([0-9]{1,18})$', 1) AS BIGINT)), 99)
                FROM loaded_houses) + row_number() OVER (ORDER BY n.house_id[2:]::BIGINT)),
       n.* EXCLUDE (house_id), true
FROM house_dimension AS n
ANTI JOIN loaded_houses AS h
  ON [n.address, n.city, n.district, n.ward, n.street]
     IS NOT DISTINCT FROM [h.address, h.city, h.district, h.ward, h.street]
 AND [n.num_bedrooms, n.num_toilets, n.room_area] IS NOT DISTINCT FROM [h.num_bedrooms, h.num_toilets, h.room_area]
