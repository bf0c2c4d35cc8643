-- Films whose rental count is among the three largest distinct counts.
SELECT film_id, rentals FROM (
  SELECT film_id, rentals, dense_rank() OVER (ORDER BY rentals DESC) AS pos FROM (
    SELECT i.film_id, CAST(count(*) AS BIGINT) AS rentals
    FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
    GROUP BY i.film_id
  ) c
) t WHERE pos <= 3
