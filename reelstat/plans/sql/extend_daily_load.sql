WITH r AS (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, body,
    coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
cur AS (SELECT day, json_array_length(body) AS records FROM r WHERE ok QUALIFY row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, response_id DESC) = 1),
days AS (SELECT CAST(unnest(generate_series(DATE '2021-07-19', DATE '2021-08-31', INTERVAL 1 DAY)) AS DATE) AS process_date)
SELECT process_date, CASE WHEN records IS NULL OR process_date > DATE '2021-08-23' THEN NULL WHEN process_date <= DATE '2021-08-10' THEN 1 ELSE 2 END AS run,
  CASE WHEN process_date <= DATE '2021-08-23' THEN records END AS records,
  (SELECT count(*) FROM r WHERE NOT ok AND r.day = process_date) AS failed
FROM days LEFT JOIN cur ON cur.day = process_date
