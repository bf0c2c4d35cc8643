-- Every moment when a rental starts or ends bounds a stretch; a film is sold out in those
-- stretches that lie within rentals of all its copies.
WITH c AS (
  SELECT inventory_id, least(rental_date, coalesce(return_date, TIMESTAMP '2021-09-01')) AS a,
    greatest(rental_date, coalesce(return_date, TIMESTAMP '2021-09-01')) AS b
  FROM rental
),
r AS (
  SELECT film_id, inventory_id, least(a, TIMESTAMP '2021-09-01') AS a, least(b, TIMESTAMP '2021-09-01') AS b
  FROM c JOIN inventory USING (inventory_id)
),
moments AS (SELECT film_id, a AS moment FROM r UNION SELECT film_id, b FROM r),
stretches AS (SELECT film_id, moment, lead(moment) OVER (PARTITION BY film_id ORDER BY moment) AS until FROM moments),
held AS (
  SELECT s.film_id, s.moment, s.until, count(DISTINCT r.inventory_id) AS n
  FROM stretches s JOIN r ON r.film_id = s.film_id AND r.a <= s.moment AND r.b >= s.until
  WHERE s.until IS NOT NULL GROUP BY ALL
),
copies AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id),
total AS (
  SELECT film_id, sum(epoch_us(until) - epoch_us(moment)) AS us FROM held JOIN copies USING (film_id) WHERE n = copies GROUP BY film_id
)
SELECT c.film_id, f.title, c.copies, CAST((coalesce(us, 0) + 18000000) // 36000000 AS DECIMAL(16, 0)) * 0.01 AS sold_out_hours
FROM copies c LEFT JOIN total USING (film_id) LEFT JOIN film f ON f.film_id = c.film_id
