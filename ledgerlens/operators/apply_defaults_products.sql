-- Product requests with stored defaults.
SELECT DISTINCT seq, coalesce(unit, 'un') AS unit, coalesce(quantity, 0) AS quantity,
  CASE WHEN min_quantity IS NULL OR min_quantity = 0 THEN 5 ELSE min_quantity END AS min_quantity,
  coalesce(unit_cost, CAST(0 AS DECIMAL(10, 2))) AS unit_cost,
  nullif(category_id, 0) AS category_id, nullif(description, '') AS description,
  nullif(location, '') AS location
FROM product_requests
