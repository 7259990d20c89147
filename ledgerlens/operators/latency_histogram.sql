-- Cumulative latency buckets per method and path over distinct requests.
WITH r AS (SELECT DISTINCT * FROM http_requests),
b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05),
  ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0), ('2.5', 2.5), ('5', 5.0), ('10', 10.0),
  ('+Inf', 'infinity'::DOUBLE)),
g AS (SELECT method, path, sum(duration_s) AS sum_s, count(*) AS total FROM r GROUP BY 1, 2)
SELECT g.method, g.path, b.le,
  (SELECT count(*) FROM r WHERE r.method = g.method AND r.path = g.path AND r.duration_s <= b.bound) AS bucket_count,
  g.sum_s, g.total
FROM g, b
