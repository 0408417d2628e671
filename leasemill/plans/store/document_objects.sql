SELECT line_no, CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') THEN doc END AS object
FROM listing_docs
