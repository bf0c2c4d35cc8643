-- Every failed answer with its day, status and reason.
SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS process_date, status,
  CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason
FROM stock_feed
WHERE NOT coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false)
