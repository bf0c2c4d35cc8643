-- Rental length in seconds with six decimals, sign kept.
SELECT rental_id, CAST(CAST((epoch_us(return_date) - epoch_us(rental_date)) AS DECIMAL(24,0)) * 0.000001 AS DECIMAL(24,6)) AS seconds FROM rental
