-- Active and inactive flags per renter, NULL when the status is unknown.
SELECT customer_id,
  CAST(CASE WHEN active IS NULL THEN NULL WHEN active = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_active,
  CAST(CASE WHEN active IS NULL THEN NULL WHEN active = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_inactive
FROM renter
