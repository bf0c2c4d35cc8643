-- The ten actor groups with the largest sum of their films' rental durations, NULL first.
SELECT a.actor_id, a.first_name, a.last_name, CAST(sum(f.rental_duration) AS BIGINT) AS sum_rent
FROM film f
LEFT JOIN film_actor fa ON fa.film_id = f.film_id
LEFT JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY sum_rent DESC NULLS FIRST, a.actor_id ASC NULLS LAST
LIMIT 10
