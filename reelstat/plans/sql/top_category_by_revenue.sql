-- The category name with the largest revenue, a NULL revenue counting as largest.
SELECT name FROM (
  SELECT c.name, sum(p.amount) AS revenue
  FROM film f
  LEFT JOIN inventory i ON i.film_id = f.film_id
  LEFT JOIN rental r ON r.inventory_id = i.inventory_id
  LEFT JOIN payment p ON p.rental_id = r.rental_id
  LEFT JOIN film_category fc ON fc.film_id = f.film_id
  LEFT JOIN category c ON c.category_id = fc.category_id
  GROUP BY c.name
  ORDER BY revenue DESC NULLS FIRST, c.name ASC NULLS LAST
  LIMIT 1
) t
