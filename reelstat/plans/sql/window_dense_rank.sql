-- Films by rental count with dense ranks.
SELECT film_id, rentals, CAST(dense_rank() OVER (ORDER BY rentals DESC) AS INTEGER) AS pos FROM (
  SELECT i.film_id, CAST(count(*) AS BIGINT) AS rentals
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY i.film_id
) t
