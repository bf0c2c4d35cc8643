-- Copies by rental count, least rented first.
SELECT inventory_id, CAST(count(*) AS BIGINT) AS rentals FROM rental GROUP BY inventory_id ORDER BY rentals ASC
