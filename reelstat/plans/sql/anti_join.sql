-- Renters who never rented anything.
SELECT cu.customer_id FROM renter cu
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.customer_id = cu.customer_id)
