-- Rental length as an interval.
SELECT rental_id, to_microseconds(epoch_us(return_date) - epoch_us(rental_date)) AS elapsed FROM rental
