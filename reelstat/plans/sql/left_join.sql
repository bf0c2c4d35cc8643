-- Every city with each of its addresses.
SELECT c.city_id, c.city, a.address_id FROM city c LEFT JOIN address a ON a.city_id = c.city_id
