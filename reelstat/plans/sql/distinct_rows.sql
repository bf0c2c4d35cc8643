-- Distinct film-category pairs.
SELECT DISTINCT film_id, category_id FROM film_category
