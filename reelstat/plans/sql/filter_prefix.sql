-- Cities whose name starts with lower-case a.
SELECT city_id, city FROM city WHERE starts_with(city, 'a')
