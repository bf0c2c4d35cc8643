-- Total paid per customer id.
SELECT customer_id, CAST(sum(amount) AS DECIMAL(15,2)) AS total FROM payment GROUP BY customer_id
