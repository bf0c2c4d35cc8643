-- Signed rental length in hours rounded to hundredths, halves away from zero.
SELECT rental_id,
  CAST(CAST(sign(epoch_us(return_date) - epoch_us(rental_date)) * ((abs(epoch_us(return_date) - epoch_us(rental_date)) + 18000000) // 36000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS hours
FROM rental
