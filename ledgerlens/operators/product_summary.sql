-- Every product with its category, exact stock value and stock status.
SELECT p.id, p.code, p.name, c.name AS category_name, c.color AS category_color,
       p.quantity, p.min_quantity,
       CAST(p.quantity * p.unit_cost AS DECIMAL(21, 2)) AS stock_value,
       CASE WHEN p.quantity <= 0 THEN 'ZERADO'
            WHEN p.quantity <= p.min_quantity THEN 'CRITICO'
            WHEN p.quantity <= 2 * p.min_quantity THEN 'ATENCAO'
            ELSE 'OK' END AS status,
       p.active
FROM products p LEFT JOIN categories c ON c.id = p.category_id
