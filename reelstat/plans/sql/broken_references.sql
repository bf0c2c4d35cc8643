SELECT 'film_category' AS from_table, 'film_id' AS from_column, film_id AS missing_id, count(*) AS row_count FROM film_category
WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film) GROUP BY film_id
UNION ALL
SELECT 'film_actor' AS from_table, 'film_id' AS from_column, film_id AS missing_id, count(*) AS row_count FROM film_actor
WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film) GROUP BY film_id
UNION ALL
SELECT 'inventory' AS from_table, 'film_id' AS from_column, film_id AS missing_id, count(*) AS row_count FROM inventory
WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film) GROUP BY film_id
UNION ALL
SELECT 'film_category' AS from_table, 'category_id' AS from_column, category_id AS missing_id, count(*) AS row_count FROM film_category
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category) GROUP BY category_id
UNION ALL
SELECT 'film_actor' AS from_table, 'actor_id' AS from_column, actor_id AS missing_id, count(*) AS row_count FROM film_actor
WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor) GROUP BY actor_id
UNION ALL
SELECT 'rental' AS from_table, 'inventory_id' AS from_column, inventory_id AS missing_id, count(*) AS row_count FROM rental
WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory) GROUP BY inventory_id
UNION ALL
SELECT 'payment' AS from_table, 'rental_id' AS from_column, rental_id AS missing_id, count(*) AS row_count FROM payment
WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental) GROUP BY rental_id
UNION ALL
SELECT 'rental' AS from_table, 'customer_id' AS from_column, customer_id AS missing_id, count(*) AS row_count FROM rental
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter) GROUP BY customer_id
UNION ALL
SELECT 'payment' AS from_table, 'customer_id' AS from_column, customer_id AS missing_id, count(*) AS row_count FROM payment
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter) GROUP BY customer_id
UNION ALL
SELECT 'renter' AS from_table, 'address_id' AS from_column, address_id AS missing_id, count(*) AS row_count FROM renter
WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address) GROUP BY address_id
UNION ALL
SELECT 'address' AS from_table, 'city_id' AS from_column, city_id AS missing_id, count(*) AS row_count FROM address
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city) GROUP BY city_id
