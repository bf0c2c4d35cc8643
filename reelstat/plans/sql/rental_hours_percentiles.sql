WITH v AS (
  SELECT c.name, (abs(epoch_us(return_date) - epoch_us(rental_date)) + 18000000) // 36000000 AS h
  FROM rental r JOIN inventory i USING (inventory_id) LEFT JOIN film_category fc ON fc.film_id = i.film_id
    LEFT JOIN category c ON c.category_id = fc.category_id
  WHERE return_date IS NOT NULL
)
SELECT name, count(*) AS rentals, CAST(quantile_disc(h, 0.5) AS DECIMAL(16, 0)) * 0.01 AS median_hours,
  CAST(quantile_disc(h, 0.9) AS DECIMAL(16, 0)) * 0.01 AS p90_hours
FROM v GROUP BY name
