-- Days and records per product over every day's current snapshot.
WITH r AS (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, status, body, error, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
cur AS (
  SELECT day, body, row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r WHERE ok AND day IS NOT NULL AND (true)
),
arr AS (SELECT day, json_transform(body, '["JSON"]') AS a FROM cur WHERE rn = 1),
rows AS (SELECT day, unnest(range(len(a))) AS i, unnest(a) AS e FROM arr)
, vals AS (SELECT day, json_extract_string(CAST(e AS VARCHAR), '$.Product_id') AS v FROM rows),
typed AS (SELECT day, CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS product_id FROM vals)
SELECT product_id, CAST(count(DISTINCT day) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS records
FROM typed WHERE product_id IS NOT NULL GROUP BY product_id
