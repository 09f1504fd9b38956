-- The catalog as it is, two columns.
SELECT product_id, category FROM products
