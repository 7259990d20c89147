-- First page (50) of product 1's movements, newest first, when it is active.
WITH own AS (
  SELECT CAST(row_number() OVER (ORDER BY m.created_at DESC, m.id DESC) AS INTEGER) AS position,
         m.id, p.code, p.name, m.kind, m.quantity, m.quantity_before, m.quantity_after, m.reason,
         m.actor, m.created_at
  FROM movements m JOIN products p ON p.id = m.product_id AND p.active
  WHERE m.product_id = 1)
SELECT * FROM own WHERE position BETWEEN 1 AND 50
