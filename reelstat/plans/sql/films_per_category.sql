-- Bridge rows per category id, named when the id has a category row, largest first.
SELECT f.category_id, c.name AS category_name, f.num
FROM (SELECT category_id, CAST(count(*) AS BIGINT) AS num FROM film_category GROUP BY category_id) f
LEFT JOIN category c ON c.category_id = f.category_id
ORDER BY f.num DESC
