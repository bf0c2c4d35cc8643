WITH first AS (
  SELECT customer_id, date_trunc('month', min(rental_date)) AS cohort FROM rental WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, rental_date) AS INTEGER) AS months_later, count(DISTINCT customer_id) AS renters
FROM rental JOIN first USING (customer_id) GROUP BY ALL
