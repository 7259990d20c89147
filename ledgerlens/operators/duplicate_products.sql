-- Pairs of active products' names that share 70 percent of their trigrams.
WITH names AS (
  SELECT trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')) AS name, count(*) AS products
  FROM products WHERE active GROUP BY 1),
grams AS (
  SELECT DISTINCT name, substr('  ' || word || ' ', i, 3) AS gram
  FROM (SELECT name, unnest(regexp_extract_all(name, '[\p{L}\p{N}]+')) AS word FROM names), range(1, 2000) t(i)
  WHERE i <= length(word) + 1),
sizes AS (SELECT name, count(*) AS n FROM grams GROUP BY name),
shared AS (SELECT a.name AS a, b.name AS b, count(*) AS n FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name GROUP BY ALL)
SELECT s.a AS name_a, s.b AS name_b, s.n / (x.n + y.n - s.n) AS similarity, p.products AS products_a, q.products AS products_b
FROM shared s JOIN sizes x ON x.name = s.a JOIN sizes y ON y.name = s.b JOIN names p ON p.name = s.a JOIN names q ON q.name = s.b
WHERE s.n / (x.n + y.n - s.n) >= 0.7
UNION ALL SELECT name, name, 1.0, products, products FROM names WHERE products > 1
