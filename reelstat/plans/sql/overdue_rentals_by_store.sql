SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS overdue,
  count(*) FILTER (WHERE r.return_date IS NULL) AS still_out
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
WHERE coalesce(r.return_date, TIMESTAMP '2021-09-01 00:00:00') > r.rental_date + to_days(f.rental_duration)
GROUP BY ALL
