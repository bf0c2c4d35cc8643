-- Each city-address-renter pairing with its city's active renter count.
SELECT c.city_id, a.address_id, cu.customer_id,
  CAST(sum(CASE WHEN cu.active IS NULL THEN NULL WHEN cu.active = 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY c.city_id) AS BIGINT) AS ca
FROM city c
LEFT JOIN address a ON a.city_id = c.city_id
LEFT JOIN renter cu ON cu.address_id = a.address_id
