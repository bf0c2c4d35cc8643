-- The day after each answer's requested day.
SELECT response_id, day, CAST(day + INTERVAL 1 DAY AS DATE) AS next_day
FROM (SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day FROM stock_feed) t
