-- Bridge rows per category id, returned with the name only.
SELECT c.name AS cat_name, f.num
FROM (SELECT category_id, CAST(count(*) AS BIGINT) AS num FROM film_category GROUP BY category_id) f
LEFT JOIN category c ON c.category_id = f.category_id
ORDER BY f.num DESC
