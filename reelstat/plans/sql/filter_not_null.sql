-- Returned rentals.
SELECT rental_id, return_date FROM rental WHERE return_date IS NOT NULL
