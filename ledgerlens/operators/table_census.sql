-- Active products, categories and movements.
SELECT 'products' AS table_name, count(*) AS rows FROM products WHERE active
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'movements', count(*) FROM movements
