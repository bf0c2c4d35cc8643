-- The store after a first run with every day's earliest good answer and a rerun of March with the latest.
WITH r AS (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, status, body, error, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
cur AS (
  SELECT day, body, row_number() OVER (
    PARTITION BY day
    ORDER BY CASE WHEN day BETWEEN DATE '2021-03-01' AND DATE '2021-03-31' THEN fetched_at END DESC,
             CASE WHEN day BETWEEN DATE '2021-03-01' AND DATE '2021-03-31' THEN response_id END DESC,
             fetched_at ASC, response_id ASC) AS rn
  FROM r WHERE ok AND day IS NOT NULL
),
arr AS (SELECT day, json_transform(body, '["JSON"]') AS a FROM cur WHERE rn = 1),
rows AS (SELECT day, unnest(range(len(a))) AS i, unnest(a) AS e FROM arr)
SELECT day AS process_date, CAST(i AS INTEGER) AS pos, CAST(e AS VARCHAR) AS record FROM rows
