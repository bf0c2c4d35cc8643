-- Snapshot days are numbered; in an unbroken period a product's days and their numbers grow alike.
WITH r AS (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, body,
    coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
cur AS (
  SELECT day, body, row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r WHERE ok AND day IS NOT NULL
),
days AS (SELECT day, json_transform(body, '["JSON"]') AS a, row_number() OVER (ORDER BY day) AS n FROM cur WHERE rn = 1),
vals AS (SELECT day, n, json_extract_string(CAST(unnest(a) AS VARCHAR), '$.Product_id') AS v FROM days),
typed AS (
  SELECT DISTINCT day, n, TRY_CAST(v AS BIGINT) AS product_id FROM vals
  WHERE regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL
),
parts AS (SELECT *, n - row_number() OVER (PARTITION BY product_id ORDER BY n) AS part FROM typed)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM parts GROUP BY product_id, part
