-- Active products ranked by the value issued in the last 30 days, classed by share of the total.
WITH value AS (
  SELECT p.id, p.code, CAST(p.unit_cost * coalesce(sum(m.quantity), 0) AS DECIMAL(31, 2)) AS issued_value
  FROM products p LEFT JOIN movements m ON m.product_id = p.id AND m.kind = 'saida'
       AND m.created_at BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 00:00:00+00'
  WHERE p.active GROUP BY p.id, p.code, p.unit_cost),
ranked AS (SELECT *, row_number() OVER by_value AS position, sum(issued_value) OVER by_value AS reached, sum(issued_value) OVER () AS total
           FROM value WINDOW by_value AS (ORDER BY issued_value DESC, id ROWS UNBOUNDED PRECEDING))
SELECT id, code, issued_value, position, CASE WHEN total > 0 THEN CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN 100 * (reached - issued_value) < 80 * total THEN 'A' WHEN 100 * (reached - issued_value) < 95 * total THEN 'B' ELSE 'C' END AS class
FROM ranked
