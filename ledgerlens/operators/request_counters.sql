-- Cumulative distinct requests per (instance, method, path, status) at every hourly scrape
-- from 2026-03-01 01:00 to 2026-03-31 00:00 UTC, from the first scrape at or after the first request.
WITH r AS (SELECT DISTINCT * FROM http_requests),
steps AS (SELECT t FROM generate_series(TIMESTAMPTZ '2026-03-01 01:00:00+00',
                                        TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 HOUR) g(t))
SELECT s.t, r.instance, r.method, r.path, r.status, count(*) AS requests
FROM r JOIN steps s ON r.ts <= s.t
GROUP BY ALL
