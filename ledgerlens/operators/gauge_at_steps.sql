-- Newest heap-used sample of each series within 2 hours before each hourly step.
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM samples
           WHERE metric = 'app_nodejs_heap_size_used_bytes' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))),
steps AS (SELECT t FROM generate_series(TIMESTAMPTZ '2026-03-29 06:00:00+00',
                                        TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 HOUR) g(t)),
hits AS (
  SELECT steps.t,
         array_to_string(list_transform(list_sort(map_entries(s.labels)),
                                        lambda e: e.key || '="' || e.value || '"'), ',') AS series,
         s.ts, s.value
  FROM s JOIN steps ON s.ts BETWEEN steps.t - INTERVAL 2 HOUR AND steps.t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY t, series ORDER BY ts DESC, value DESC) AS rn FROM hits)
SELECT t, series, value FROM ranked WHERE rn = 1
