-- Movements left after purging the inactive products.
SELECT id, product_id, quantity_after FROM movements
WHERE product_id NOT IN (SELECT id FROM products WHERE NOT active)
