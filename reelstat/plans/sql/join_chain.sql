-- Every film joined outward through copies, rentals, renters, addresses, cities and categories.
SELECT f.film_id, i.inventory_id, r.rental_id, cu.customer_id, cu.address_id, ci.city_id, ci.city,
  fc.category_id, c.name
FROM film f
LEFT JOIN inventory i ON i.film_id = f.film_id
LEFT JOIN rental r ON r.inventory_id = i.inventory_id
LEFT JOIN renter cu ON cu.customer_id = r.customer_id
LEFT JOIN address a ON a.address_id = cu.address_id
LEFT JOIN city ci ON ci.city_id = a.city_id
LEFT JOIN film_category fc ON fc.film_id = f.film_id
LEFT JOIN category c ON c.category_id = fc.category_id
