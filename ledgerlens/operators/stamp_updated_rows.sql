-- updated_at stamped with 2026-03-31 00:00 UTC on products named by update or delete requests.
SELECT id, code, quantity, active,
  CASE WHEN id IN (SELECT id FROM product_requests WHERE op IN ('update', 'delete') AND id IS NOT NULL)
       THEN TIMESTAMPTZ '2026-03-31 00:00:00+00' ELSE updated_at END AS updated_at
FROM products
