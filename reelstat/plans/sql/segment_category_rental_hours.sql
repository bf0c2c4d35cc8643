-- Rounded rental hours per city segment and category name.
WITH chain AS (
  SELECT ci.city, c.name,
    CAST(CAST((abs(epoch_us(r.return_date) - epoch_us(r.rental_date)) + 18000000) // 36000000 AS DECIMAL(18,0)) * 0.01
      AS DECIMAL(18,2)) AS hours
  FROM film f
  JOIN inventory i ON i.film_id = f.film_id
  JOIN rental r ON r.inventory_id = i.inventory_id
  JOIN renter cu ON cu.customer_id = r.customer_id
  JOIN address a ON a.address_id = cu.address_id
  JOIN city ci ON ci.city_id = a.city_id
  LEFT JOIN film_category fc ON fc.film_id = f.film_id
  LEFT JOIN category c ON c.category_id = fc.category_id
)
SELECT 'For cities started with a' AS title, name, CAST(sum(hours) AS DECIMAL(28,2)) AS sum_rental
FROM chain WHERE starts_with(city, 'a') GROUP BY name
UNION ALL
SELECT 'For cities contain -' AS title, name, CAST(sum(hours) AS DECIMAL(28,2)) AS sum_rental
FROM chain WHERE city LIKE '%-%' GROUP BY name
