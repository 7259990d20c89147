-- What low products need to reach twice their minimum.
SELECT id, code, name, quantity, min_quantity,
       greatest(2 * CAST(min_quantity AS BIGINT) - quantity, 0) AS order_quantity,
       CAST(greatest(2 * CAST(min_quantity AS BIGINT) - quantity, 0) * unit_cost AS DECIMAL(31, 2)) AS added_value
FROM products WHERE active AND quantity <= min_quantity
