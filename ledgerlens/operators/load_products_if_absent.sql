-- Insert candidates whose code is not in the catalog, lowest seq per code.
SELECT min(seq) AS seq, code FROM product_requests
WHERE op = 'insert' AND code IS NOT NULL AND code NOT IN (SELECT code FROM products)
GROUP BY code
