-- Each rental's day as YYYY-MM-DD.
SELECT rental_id, strftime(rental_date, '%Y-%m-%d') AS rental_day FROM rental
