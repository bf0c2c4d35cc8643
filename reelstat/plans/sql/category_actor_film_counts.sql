-- Film credits per actor id within the Children category, with their dense rank.
SELECT actor_id, cnt, CAST(dense_rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS pos FROM (
  SELECT fa.actor_id, CAST(count(*) AS BIGINT) AS cnt
  FROM film_actor fa
  JOIN film_category fc ON fc.film_id = fa.film_id
  WHERE fc.category_id IN (SELECT category_id FROM category WHERE name = 'Children')
  GROUP BY fa.actor_id
) t
