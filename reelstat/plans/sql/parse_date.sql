-- Requested day of every answer, padded or not; invalid text gives NULL.
SELECT response_id, process_date, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day FROM stock_feed
