-- Active products that share name and unit, merged into the lowest id of each group.
WITH named AS (
  SELECT id, quantity, min(id) OVER same AS kept_id, count(*) OVER same AS n, sum(quantity) OVER same AS stock, clean
  FROM (SELECT *, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')) AS clean FROM products WHERE active)
  WINDOW same AS (PARTITION BY clean, unit)),
grouped AS (SELECT * FROM named WHERE n > 1 AND clean <> ''),
moved AS (SELECT g.kept_id, count(*) AS movements FROM movements m JOIN grouped g ON g.id = m.product_id GROUP BY g.kept_id)
SELECT g.id, g.kept_id, g.id = g.kept_id AS active, CAST(CASE WHEN g.id = g.kept_id THEN g.stock ELSE 0 END AS BIGINT) AS quantity,
       CASE WHEN g.id = g.kept_id THEN coalesce(m.movements, 0) ELSE 0 END AS movements
FROM grouped g LEFT JOIN moved m USING (kept_id)
