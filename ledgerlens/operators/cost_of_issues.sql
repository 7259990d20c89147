-- Units issued per date and category, at the unit cost of the moment and at today's.
WITH log AS (SELECT * FROM audit_log WHERE table_name = 'produtos'),
sold AS (SELECT id, product_id, created_at, quantity FROM movements WHERE kind = 'saida'),
before AS (
  SELECT s.id, arg_max(struct_pack(image := CASE WHEN action <> 'DELETE' THEN new_data END), (l.created_at, l.id)) AS state
  FROM sold s JOIN log l ON l.record_id = s.product_id AND l.created_at <= s.created_at
  WHERE action = 'DELETE' OR new_data IS NOT NULL GROUP BY s.id),
after AS (
  SELECT s.id, arg_min(struct_pack(image := CASE WHEN action <> 'INSERT' THEN old_data END), (l.created_at, l.id)) AS state
  FROM sold s JOIN log l ON l.record_id = s.product_id AND l.created_at > s.created_at
  WHERE action = 'INSERT' OR old_data IS NOT NULL GROUP BY s.id),
priced AS (
  SELECT s.*, CAST((CASE WHEN b.id IS NOT NULL THEN b.state.image ELSE a.state.image END) ->> 'preco_custo' AS DECIMAL(10, 2)) AS logged
  FROM sold s LEFT JOIN before b ON b.id = s.id LEFT JOIN after a ON a.id = s.id)
SELECT CAST(s.created_at AS DATE) AS date, p.category_id, CAST(sum(s.quantity) AS BIGINT) AS units,
       sum(s.quantity * coalesce(s.logged, p.unit_cost, 0)) AS cost_then, sum(s.quantity * coalesce(p.unit_cost, 0)) AS cost_now
FROM priced s LEFT JOIN products p ON p.id = s.product_id
GROUP BY ALL
