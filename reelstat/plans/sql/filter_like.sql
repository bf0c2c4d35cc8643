-- Cities whose name contains an ASCII hyphen-minus.
SELECT city_id, city FROM city WHERE city LIKE '%-%'
