-- Active products whose stock differs from their newest movement's balance.
WITH ranked AS (
  SELECT product_id, quantity_after,
         row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS rn
  FROM movements)
SELECT p.id AS product_id, p.quantity, r.quantity_after AS ledger_quantity,
       p.quantity - r.quantity_after AS drift
FROM products p JOIN ranked r ON r.product_id = p.id AND r.rn = 1
WHERE p.active AND p.quantity <> r.quantity_after
