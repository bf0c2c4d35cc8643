-- Answers for the days 2021-01-01 to 2021-04-18, typed.
SELECT response_id, day AS process_date, fetched_at, status, body, error FROM (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, status, body, error FROM stock_feed
) t WHERE day BETWEEN DATE '2021-01-01' AND DATE '2021-04-18'
