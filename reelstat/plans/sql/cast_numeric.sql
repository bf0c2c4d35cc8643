-- Absolute rental length in hours with twelve decimals, halves up: round(us * 2500 / 9) / 1e12.
SELECT rental_id,
  CAST(CAST((CAST(abs(epoch_us(return_date) - epoch_us(rental_date)) AS HUGEINT) * 5000 + 9) // 18 AS DECIMAL(25,0)) * 0.000000000001 AS DECIMAL(38,12))
    AS hours_numeric
FROM rental
