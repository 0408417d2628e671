SELECT 'AM' || (999 + row_number() OVER (ORDER BY amenity_name)) AS amenity_id, *
FROM (SELECT unnest(names) AS amenity_name, amenity_category
      FROM (VALUES ('Interior', ['nội thất', 'nhà bếp', 'tủ']),
                   ('Exterior', ['ban công', 'cửa sổ', 'có sân']),
                   ('Facilities', ['wifi', 'thang máy', 'máy lạnh']),
                   ('Location', ['mặt tiền', 'hẻm', 'gần']),
                   ('Pricing', ['thương lượng', 'ưu tiên', 'hợp đồng'])) AS categories (amenity_category, names))
