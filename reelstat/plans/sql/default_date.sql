-- Requested day, or the given today (2021-08-23) when the date is missing or blank.
SELECT response_id,
  CASE WHEN process_date IS NULL OR trim(process_date) = '' THEN DATE '2021-08-23' ELSE CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END END AS day
FROM stock_feed
