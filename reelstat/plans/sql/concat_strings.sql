-- Storage key of each requested day's snapshot file.
SELECT day, strftime(day, '%Y-%m-%d') || '/' || strftime(day, '%Y-%m-%d') || '.json' AS file_key
FROM (SELECT DISTINCT CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day FROM stock_feed) t WHERE day IS NOT NULL
