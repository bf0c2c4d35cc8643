-- Actors in the three highest dense ranks of Children films, from rank three to rank one.
SELECT r.actor_id, a.first_name, a.last_name FROM (
  SELECT actor_id, dense_rank() OVER (ORDER BY cnt DESC) AS pos FROM (
    SELECT fa.actor_id, count(*) AS cnt
    FROM film_actor fa
    JOIN film_category fc ON fc.film_id = fa.film_id
    WHERE fc.category_id IN (SELECT category_id FROM category WHERE name = 'Children')
    GROUP BY fa.actor_id
  ) c
) r
LEFT JOIN actor a ON a.actor_id = r.actor_id
WHERE r.pos <= 3
ORDER BY r.pos DESC
