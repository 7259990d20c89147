-- Level of every moved product at the end of each day of March 1 to 30; days without movements repeat it.
WITH days AS (SELECT CAST(unnest(range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS date),
moved AS (SELECT product_id, min(CAST(created_at AS DATE)) AS first FROM movements GROUP BY product_id)
SELECT d.date, p.product_id,
       (SELECT count(*) FROM movements m WHERE m.product_id = p.product_id AND CAST(m.created_at AS DATE) = d.date) AS movements,
       l.quantity_after AS quantity, CAST(l.quantity_after * r.unit_cost AS DECIMAL(21, 2)) AS stock_value
FROM moved p JOIN days d ON d.date >= p.first
ASOF JOIN (SELECT product_id, quantity_after, CAST(created_at AS DATE) AS day FROM movements
           QUALIFY row_number() OVER (PARTITION BY product_id, CAST(created_at AS DATE) ORDER BY created_at DESC, id DESC) = 1) l
  ON l.product_id = p.product_id AND l.day <= d.date
LEFT JOIN products r ON r.id = p.product_id
