-- Duplicate keys and orphan foreign keys.
SELECT 'duplicate' AS "check", 'categories.id' AS "column", CAST(id AS VARCHAR) AS value, count(*) AS rows FROM categories GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'duplicate', 'categories.name', name, count(*) FROM categories GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'duplicate', 'products.id', CAST(id AS VARCHAR), count(*) FROM products GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'duplicate', 'products.code', code, count(*) FROM products GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'duplicate', 'movements.id', CAST(id AS VARCHAR), count(*) FROM movements GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'orphan', 'products.category_id', CAST(category_id AS VARCHAR), count(*) FROM products
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories) GROUP BY category_id
UNION ALL SELECT 'orphan', 'movements.product_id', CAST(product_id AS VARCHAR), count(*) FROM movements
  WHERE product_id NOT IN (SELECT id FROM products) GROUP BY product_id
