WITH r AS (
  SELECT response_id, CASE WHEN regexp_full_match(process_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) END AS day, fetched_at, body,
    coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS ok
  FROM stock_feed
),
cur AS (SELECT day, body FROM r WHERE ok AND day IS NOT NULL QUALIFY row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, response_id DESC) = 1),
records AS (SELECT day, unnest(json_transform(body, '["JSON"]')) AS record FROM cur),
fields AS (SELECT day, record, unnest(json_keys(record)) AS field FROM records WHERE json_type(record) = 'OBJECT'),
typed AS (SELECT day, field, json_type(json_extract(record, '$."' || field || '"')) AS t FROM fields)
SELECT field, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(t) ELSE 'number' END AS type,
  count(*) AS records, min(day) AS first_day, max(day) AS last_day
FROM typed GROUP BY ALL
