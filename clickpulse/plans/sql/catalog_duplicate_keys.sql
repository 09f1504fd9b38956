-- Catalog ids listed more than once and whether their categories conflict.
SELECT product_id,
       count(*) AS catalog_rows,
       count(DISTINCT category) AS categories,
       (count(DISTINCT category) > 1
        OR (count(category) > 0 AND count(category) < count(*))) AS conflicting
FROM products
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 2
