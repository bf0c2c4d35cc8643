-- Each rental with the film of its copy.
SELECT r.rental_id, i.film_id FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
