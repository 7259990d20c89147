-- Headline figures at 2026-03-31 00:00 UTC.
SELECT
  (SELECT count(*) FROM products WHERE active) AS active_products,
  (SELECT count(*) FROM products WHERE active AND quantity <= min_quantity) AS low_stock,
  (SELECT CAST(coalesce(sum(CAST(quantity * unit_cost AS DECIMAL(21, 2))), 0) AS DECIMAL(31, 2))
     FROM products WHERE active) AS stock_value,
  (SELECT count(*) FROM movements
     WHERE created_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
       AND created_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00') AS movements_24h,
  TIMESTAMPTZ '2026-03-31 00:00:00+00' AS as_of
