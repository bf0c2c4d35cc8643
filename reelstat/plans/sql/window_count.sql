-- Each bridge row with its category's number of bridge rows.
SELECT film_id, category_id, CAST(count(*) OVER (PARTITION BY category_id) AS BIGINT) AS cat_rows FROM film_category
