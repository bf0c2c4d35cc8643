-- Per day from 2021-01-01 to 2021-08-31: answers, failures, loaded flag and current record count.
WITH r AS (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, status, body, error, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
days AS (SELECT CAST(d AS DATE) AS process_date FROM generate_series(DATE '2021-01-01', DATE '2021-08-31', INTERVAL 1 DAY) g(d)),
per_day AS (SELECT day, count(*) AS responses, count(*) FILTER (WHERE NOT ok) AS failed FROM r WHERE day IS NOT NULL GROUP BY day),
cur AS (
  SELECT day, json_array_length(body) AS records,
    row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r WHERE ok AND day IS NOT NULL
)
SELECT d.process_date, CAST(coalesce(p.responses, 0) AS BIGINT) AS responses,
  CAST(coalesce(p.failed, 0) AS BIGINT) AS failed, c.records IS NOT NULL AS loaded, CAST(c.records AS BIGINT) AS records
FROM days d
LEFT JOIN per_day p ON p.day = d.process_date
LEFT JOIN (SELECT day, records FROM cur WHERE rn = 1) c ON c.day = d.process_date
