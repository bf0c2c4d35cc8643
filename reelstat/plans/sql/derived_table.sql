-- Payment total per film attached to every film.
SELECT f.film_id, CAST(t.revenue AS DECIMAL(15,2)) AS revenue
FROM film f
LEFT JOIN (
  SELECT i.film_id, sum(p.amount) AS revenue
  FROM payment p
  JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY i.film_id
) t ON t.film_id = f.film_id
