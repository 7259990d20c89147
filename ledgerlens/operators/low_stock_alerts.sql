-- Active products at or below their minimum, numbered by name then id.
SELECT CAST(row_number() OVER (ORDER BY p.name, p.id) AS INTEGER) AS position,
       p.id, p.code, p.name, p.quantity, p.min_quantity, c.name AS category_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id
WHERE p.active AND p.quantity <= p.min_quantity
