WITH r AS (SELECT rental_id, film_id, rental.last_update < TIMESTAMP '2021-06-01' AS early FROM rental JOIN inventory USING (inventory_id)),
n AS (SELECT film_id, count(*) FILTER (WHERE early) AS before, count(*) AS n FROM r GROUP BY film_id),
p AS (
  SELECT film_id, sum(amount) FILTER (WHERE early AND payment_date < TIMESTAMP '2021-06-01') AS before, sum(amount) AS paid
  FROM payment JOIN r USING (rental_id) GROUP BY film_id
)
SELECT f.film_id, coalesce(n.before, 0) AS rentals_before, p.before AS paid_before, coalesce(n.n, 0) AS rentals, p.paid
FROM film f LEFT JOIN n USING (film_id) LEFT JOIN p USING (film_id)
