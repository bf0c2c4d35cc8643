-- Open rentals.
SELECT rental_id, rental_date, inventory_id, customer_id FROM rental WHERE return_date IS NULL
