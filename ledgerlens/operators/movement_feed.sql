-- Newest 50 movements of every active product, then only receipts, numbered newest first.
WITH newest AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.product_id ORDER BY m.created_at DESC, m.id DESC) AS rn
  FROM movements m WHERE m.product_id IN (SELECT id FROM products WHERE active)),
kept AS (SELECT * FROM newest WHERE rn <= 50 AND kind = 'entrada')
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
       id, product_id, kind, quantity, created_at, (SELECT count(*) FROM kept) AS total
FROM kept
