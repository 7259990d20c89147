-- The first delete of an active product deactivates it; the rest are not found.
WITH r AS (SELECT DISTINCT seq, id FROM product_requests WHERE op = 'delete'),
firsts AS (SELECT min(r.seq) AS seq FROM r JOIN products p ON p.id = r.id AND p.active GROUP BY r.id)
SELECT seq, id, CASE WHEN seq IN (SELECT seq FROM firsts) THEN 'deactivated' ELSE 'not_found' END AS outcome
FROM r
