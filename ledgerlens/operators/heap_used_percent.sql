-- Heap used over heap total in percent per series and hourly step (newest samples within 2 hours).
WITH steps AS (SELECT t FROM generate_series(TIMESTAMPTZ '2026-03-29 06:00:00+00',
                                        TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 HOUR) g(t)),
used AS (
  SELECT t, series, labels, value FROM (
    SELECT steps.t,
           array_to_string(list_transform(list_sort(map_entries(s.labels)),
                                          lambda e: e.key || '="' || e.value || '"'), ',') AS series,
           s.labels, s.ts, s.value,
           row_number() OVER (PARTITION BY steps.t, s.labels ORDER BY s.ts DESC, s.value DESC) AS rn
    FROM (SELECT DISTINCT metric, labels, ts, value FROM samples
          WHERE metric = 'app_nodejs_heap_size_used_bytes' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))) s
    JOIN steps ON s.ts BETWEEN steps.t - INTERVAL 2 HOUR AND steps.t)
  WHERE rn = 1),
total AS (
  SELECT t, series, labels, value FROM (
    SELECT steps.t,
           array_to_string(list_transform(list_sort(map_entries(s.labels)),
                                          lambda e: e.key || '="' || e.value || '"'), ',') AS series,
           s.labels, s.ts, s.value,
           row_number() OVER (PARTITION BY steps.t, s.labels ORDER BY s.ts DESC, s.value DESC) AS rn
    FROM (SELECT DISTINCT metric, labels, ts, value FROM samples
          WHERE metric = 'app_nodejs_heap_size_total_bytes' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))) s
    JOIN steps ON s.ts BETWEEN steps.t - INTERVAL 2 HOUR AND steps.t)
  WHERE rn = 1)
SELECT u.t, u.series, CASE WHEN t2.value = 0 THEN NULL ELSE 100.0 * u.value / t2.value END AS value
FROM used u JOIN total t2 ON u.t = t2.t AND u.series = t2.series
