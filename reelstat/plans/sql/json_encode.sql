-- Each answer's metadata as a JSON object with explicit nulls.
SELECT response_id,
  CAST(to_json({'response_id': response_id, 'process_date': strftime(CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END, '%Y-%m-%d'),
    'status': status, 'error': error}) AS VARCHAR) AS doc
FROM stock_feed
