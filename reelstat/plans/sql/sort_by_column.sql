-- Films by rental duration, longest first, NULL first.
SELECT film_id, rental_duration FROM film ORDER BY rental_duration DESC NULLS FIRST
