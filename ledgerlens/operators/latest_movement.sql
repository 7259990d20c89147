-- Each active product with its newest movement (latest created_at, then highest id).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS rn
  FROM movements)
SELECT p.id, p.code, p.name, p.quantity, r.created_at AS last_at, r.kind AS last_kind,
       r.quantity AS last_quantity, r.actor AS last_actor
FROM products p LEFT JOIN ranked r ON r.product_id = p.id AND r.rn = 1
WHERE p.active
