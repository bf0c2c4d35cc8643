-- Rental length in hours as a double, sign kept.
SELECT rental_id, CAST((epoch_us(return_date) - epoch_us(rental_date)) AS DOUBLE) / 3600000000.0 AS hours FROM rental
