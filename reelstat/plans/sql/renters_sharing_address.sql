-- Renters whose address is shared, with the number of other renters registered there.
SELECT customer_id, address_id, others FROM (
  SELECT customer_id, address_id, CAST(count(*) OVER (PARTITION BY address_id) - 1 AS BIGINT) AS others
  FROM renter WHERE address_id IS NOT NULL
) t WHERE others > 0
