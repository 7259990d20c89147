-- Active products matching 'cabo' with category name and color, numbered by name then id.
SELECT CAST(row_number() OVER (ORDER BY p.name, p.id) AS INTEGER) AS position,
       p.id, p.code, p.name, c.name AS category_name, c.color AS category_color,
       p.quantity, p.min_quantity
FROM products p LEFT JOIN categories c ON c.id = p.category_id
WHERE p.active AND (p.name ILIKE '%cabo%' OR p.code ILIKE '%cabo%')
