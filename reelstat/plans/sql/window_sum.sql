-- Each payment with its customer id's total.
SELECT payment_id, customer_id,
  CAST(sum(amount) OVER (PARTITION BY customer_id) AS DECIMAL(15,2)) AS customer_total
FROM payment
