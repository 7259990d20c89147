-- Per active product: movements, pages of 50 and whether a next page exists at offset 0.
SELECT p.id AS product_id, coalesce(m.n, 0) AS total,
       CAST(ceil(coalesce(m.n, 0) / 50.0) AS BIGINT) AS pages,
       50 < coalesce(m.n, 0) AS has_next
FROM products p LEFT JOIN (SELECT product_id, count(*) AS n FROM movements GROUP BY 1) m
  ON m.product_id = p.id
WHERE p.active
