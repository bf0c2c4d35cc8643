-- Categories named exactly Children.
SELECT category_id, name FROM category WHERE name = 'Children'
