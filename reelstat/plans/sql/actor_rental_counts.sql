-- Rental credits per actor group: every cast row times every rental of the film's copies.
SELECT a.actor_id, a.first_name, a.last_name, CAST(count(*) AS BIGINT) AS rents
FROM film_actor fa
JOIN film f ON f.film_id = fa.film_id
JOIN inventory i ON i.film_id = f.film_id
JOIN rental r ON r.inventory_id = i.inventory_id
LEFT JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
