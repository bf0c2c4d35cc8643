-- Returned rentals per staff member.
SELECT staff_id, CAST(count(return_date) AS BIGINT) AS returned FROM rental GROUP BY staff_id
