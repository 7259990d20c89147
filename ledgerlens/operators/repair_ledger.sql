-- The ledger without repeated openings, every balance following from the one before.
WITH RECURSIVE numbered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS place FROM movements),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS n FROM numbered
  WHERE place = 1 OR NOT coalesce(kind = 'entrada' AND reason = 'Estoque inicial' AND actor = 'sistema' AND quantity_before = 0, false)),
chain AS (
  SELECT id, product_id, n, CAST(quantity_before AS BIGINT) AS qb,
         CAST(CASE kind WHEN 'entrada' THEN quantity_before + quantity WHEN 'saida' THEN quantity_before - quantity WHEN 'ajuste' THEN quantity ELSE quantity_before END AS BIGINT) AS qa
  FROM kept WHERE n = 1
  UNION ALL
  SELECT k.id, k.product_id, k.n, c.qa,
         CASE k.kind WHEN 'entrada' THEN c.qa + k.quantity WHEN 'saida' THEN c.qa - k.quantity WHEN 'ajuste' THEN k.quantity ELSE c.qa END
  FROM chain c JOIN kept k ON k.product_id = c.product_id AND k.n = c.n + 1)
SELECT c.id, c.product_id, c.qb AS quantity_before, c.qa AS quantity_after,
       c.qb <> m.quantity_before OR c.qa <> m.quantity_after AS changed
FROM chain c JOIN movements m ON m.id = c.id
