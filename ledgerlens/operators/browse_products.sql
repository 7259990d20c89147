-- First page (20) of active products by name then id, with relevance 1 and the total.
WITH active AS (SELECT * FROM products WHERE active),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position, id, code, name, category_id
  FROM active)
SELECT n.position, n.id, n.code, n.name, c.name AS category_name, 1.0::DOUBLE AS relevance,
       (SELECT count(*) FROM active) AS total
FROM numbered n LEFT JOIN categories c ON c.id = n.category_id
WHERE n.position BETWEEN 1 AND 20
