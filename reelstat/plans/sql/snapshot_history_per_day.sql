-- Every good answer of every day, its record count and whether it is the day's latest good answer.
WITH r AS (
  SELECT response_id,
    CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day,
    fetched_at, body,
    coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
good AS (
  SELECT day, response_id, fetched_at, CAST(json_array_length(body) AS BIGINT) AS records,
    row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r WHERE ok AND day IS NOT NULL
)
SELECT day AS process_date, response_id, fetched_at, records, rn = 1 AS current FROM good
