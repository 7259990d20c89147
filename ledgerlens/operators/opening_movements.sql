-- One opening receipt per product holding stock.
SELECT id AS product_id, 'entrada' AS kind, quantity, 0 AS quantity_before, quantity AS quantity_after,
       'Estoque inicial' AS reason, 'sistema' AS actor
FROM products WHERE quantity > 0
