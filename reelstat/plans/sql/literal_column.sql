-- Cities starting with lower-case a, tagged with the segment label.
SELECT 'For cities started with a' AS title, city_id, city FROM city WHERE starts_with(city, 'a')
