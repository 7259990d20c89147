-- Receipts that the stock on hand at the end of March 30 comes from, newest first.
WITH held AS (SELECT id, quantity, unit_cost FROM products WHERE active AND quantity > 0),
taken AS (
  SELECT m.product_id, m.id, m.created_at, m.quantity, h.quantity AS stock, h.unit_cost,
         coalesce(sum(m.quantity) OVER (PARTITION BY m.product_id ORDER BY m.created_at DESC, m.id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM movements m JOIN held h ON h.id = m.product_id
  WHERE m.kind = 'entrada' AND m.quantity > 0 AND m.created_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'),
supplied AS (SELECT product_id, id, created_at, CAST(least(quantity, stock - newer) AS BIGINT) AS units, unit_cost FROM taken WHERE newer < stock)
SELECT product_id, id AS movement_id, created_at AS received_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(created_at)) / 86400000000) AS INTEGER) AS age_days,
       units AS units_left, CAST(units * unit_cost AS DECIMAL(31, 2)) AS stock_value
FROM supplied
UNION ALL
SELECT h.id, NULL, NULL, NULL, h.quantity - coalesce(s.units, 0), CAST((h.quantity - coalesce(s.units, 0)) * h.unit_cost AS DECIMAL(31, 2))
FROM held h LEFT JOIN (SELECT product_id, sum(units) AS units FROM supplied GROUP BY product_id) s ON s.product_id = h.id
WHERE h.quantity > coalesce(s.units, 0)
