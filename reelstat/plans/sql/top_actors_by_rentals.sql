-- The ten actor groups with the most rental credits; ties to the smaller id, NULL last.
SELECT actor_id, first_name, last_name FROM (
  SELECT a.actor_id, a.first_name, a.last_name, count(*) AS rents
  FROM film_actor fa
  JOIN film f ON f.film_id = fa.film_id
  JOIN inventory i ON i.film_id = f.film_id
  JOIN rental r ON r.inventory_id = i.inventory_id
  LEFT JOIN actor a ON a.actor_id = fa.actor_id
  GROUP BY a.actor_id, a.first_name, a.last_name
  ORDER BY rents DESC, a.actor_id ASC NULLS LAST
  LIMIT 10
) t
