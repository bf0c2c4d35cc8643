-- Rental length in seconds made positive.
SELECT rental_id, CAST(CAST(abs(epoch_us(return_date) - epoch_us(rental_date)) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(24,6)) AS abs_seconds FROM rental
