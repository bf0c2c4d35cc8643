-- Films filed under Children, each once.
SELECT f.film_id, f.title FROM film f
WHERE f.film_id IN (
  SELECT fc.film_id FROM film_category fc
  WHERE fc.category_id IN (SELECT category_id FROM category WHERE name = 'Children'))
