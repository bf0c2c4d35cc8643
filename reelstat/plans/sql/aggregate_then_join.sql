-- Rentals per renter id, named after counting.
SELECT r.customer_id, r.rentals, cu.first_name, cu.last_name
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS rentals FROM rental GROUP BY customer_id) r
LEFT JOIN renter cu ON cu.customer_id = r.customer_id
