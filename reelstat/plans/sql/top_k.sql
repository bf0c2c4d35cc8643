-- The ten most rented films; ties to the smaller film id.
SELECT i.film_id, CAST(count(*) AS BIGINT) AS rentals
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.film_id
ORDER BY rentals DESC, i.film_id ASC
LIMIT 10
