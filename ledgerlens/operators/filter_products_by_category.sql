-- Active products of category 1.
SELECT id, code, name, category_id FROM products WHERE active AND category_id = 1
