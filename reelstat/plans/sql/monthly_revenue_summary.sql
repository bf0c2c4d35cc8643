WITH p AS (
  SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, i.store_id, i.film_id, amount
  FROM payment LEFT JOIN rental r ON r.rental_id = payment.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
)
SELECT 'category' AS level, month, store_id, c.name AS category, count(*) AS payments, sum(amount) AS revenue
FROM p LEFT JOIN film_category fc ON fc.film_id = p.film_id LEFT JOIN category c ON c.category_id = fc.category_id GROUP BY ALL
UNION ALL SELECT 'store', month, store_id, NULL, count(*), sum(amount) FROM p GROUP BY month, store_id
UNION ALL SELECT 'month', month, NULL, NULL, count(*), sum(amount) FROM p GROUP BY month
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(amount) FROM p HAVING count(*) > 0
