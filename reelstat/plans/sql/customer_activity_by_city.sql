-- Active and inactive renters per city, NULL where no status is known, by cna descending NULL first.
SELECT c.city_id AS c_id, c.city,
  CAST(sum(CASE WHEN r.active IS NULL THEN NULL WHEN r.active = 1 THEN 1 ELSE 0 END) AS BIGINT) AS ca,
  CAST(sum(CASE WHEN r.active IS NULL THEN NULL WHEN r.active = 0 THEN 1 ELSE 0 END) AS BIGINT) AS cna
FROM city c
LEFT JOIN address a ON a.city_id = c.city_id
LEFT JOIN renter r ON r.address_id = a.address_id
GROUP BY c.city_id, c.city
ORDER BY cna DESC NULLS FIRST
