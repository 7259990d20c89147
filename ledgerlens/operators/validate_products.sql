-- Broken request rules of each distinct product request, in rule order.
WITH r AS (SELECT DISTINCT * FROM product_requests),
e AS (
  SELECT seq, list_filter([
    CASE WHEN code IS NULL THEN 'code:required' END,
    CASE WHEN NOT regexp_full_match(code, '[A-Z0-9-]{4,20}') THEN 'code:pattern' END,
    CASE WHEN name IS NULL THEN 'name:required' END,
    CASE WHEN length(name) < 2 OR length(name) > 100 THEN 'name:length' END,
    CASE WHEN length(description) > 500 THEN 'description:max' END,
    CASE WHEN unit NOT IN ('un', 'cx', 'rolo', 'kg', 'lt', 'm') THEN 'unit:invalid' END,
    CASE WHEN quantity < 0 OR quantity > 999999 THEN 'quantity:range' END,
    CASE WHEN min_quantity < 0 THEN 'min_quantity:min' END,
    CASE WHEN unit_cost < 0 OR unit_cost > 999999.99 THEN 'unit_cost:range' END,
    CASE WHEN length(location) > 50 THEN 'location:max' END], lambda x: x IS NOT NULL) AS errors
  FROM r)
SELECT seq, len(errors) = 0 AS valid, errors FROM e
