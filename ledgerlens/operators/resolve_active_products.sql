-- Whether each distinct request names an active product.
SELECT DISTINCT r.seq, r.product_id, r.product_id IN (SELECT id FROM products WHERE active) IS TRUE AS found
FROM movement_requests r
