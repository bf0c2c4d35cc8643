-- Both city segments stacked.
SELECT 'For cities started with a' AS title, city_id FROM city WHERE starts_with(city, 'a')
UNION ALL
SELECT 'For cities contain -' AS title, city_id FROM city WHERE city LIKE '%-%'
