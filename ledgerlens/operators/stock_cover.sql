-- Days of stock left per active product at the rate of issues over the 30 days to 2026-03-31 00:00 UTC.
WITH o AS (
  SELECT product_id, sum(quantity) AS units_out FROM movements
  WHERE kind = 'saida' AND created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND created_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
  GROUP BY product_id)
SELECT p.id AS product_id, p.code, p.quantity, CAST(coalesce(o.units_out, 0) AS BIGINT) AS units_out,
       coalesce(o.units_out, 0) / 30.0 AS avg_daily_out,
       CASE WHEN coalesce(o.units_out, 0) > 0 THEN p.quantity / (o.units_out / 30.0) END AS days_of_cover
FROM products p LEFT JOIN o ON o.product_id = p.id
WHERE p.active
