SELECT r.rental_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, i.film_id, i.store_id, a.city_id,
  coalesce((SELECT list(category_id ORDER BY category_id) FROM film_category fc WHERE fc.film_id = i.film_id), []) AS category_ids,
  CAST((abs(epoch_us(r.return_date) - epoch_us(r.rental_date)) + 18000000) // 36000000 AS DECIMAL(16, 0)) * 0.01 AS hours,
  (SELECT sum(amount) FROM payment p WHERE p.rental_id = r.rental_id) AS paid
FROM rental r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN renter c ON c.customer_id = r.customer_id
  LEFT JOIN address a ON a.address_id = c.address_id
