-- Per category of the active catalog: products, low-stock products and stock value;
-- products whose category is missing or unknown share a null category.
WITH a AS (
  SELECT p.*, c.id AS cid, c.name AS cname
  FROM products p LEFT JOIN categories c ON c.id = p.category_id WHERE p.active)
SELECT cid AS category_id, cname AS category_name, count(*) AS products,
       count(*) FILTER (WHERE quantity <= min_quantity) AS low_stock,
       CAST(sum(CAST(quantity * unit_cost AS DECIMAL(21, 2))) AS DECIMAL(31, 2)) AS stock_value
FROM a GROUP BY 1, 2
