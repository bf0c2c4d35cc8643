-- Every element of every good answer, with its position.
WITH r AS (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, status, body, error, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
arr AS (SELECT response_id, json_transform(body, '["JSON"]') AS a FROM r WHERE ok),
rows AS (SELECT response_id, unnest(range(len(a))) AS i, unnest(a) AS e FROM arr)
SELECT response_id, CAST(i AS INTEGER) AS pos, CAST(e AS VARCHAR) AS record FROM rows
