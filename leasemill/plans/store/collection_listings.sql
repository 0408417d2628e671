SELECT * EXCLUDE (line_no, status), min(line_no) OVER (PARTITION BY posting_id) AS first_seq, line_no AS last_seq
FROM collection_scan
WHERE status = 'ok'
QUALIFY line_no = max(line_no) OVER (PARTITION BY posting_id)
