-- Category id and name renamed for joining.
SELECT category_id AS id, name AS cat_name FROM category
