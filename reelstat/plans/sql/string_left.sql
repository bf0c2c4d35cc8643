-- First character of every city name.
SELECT city_id, substring(city, 1, 1) AS first_char FROM city
