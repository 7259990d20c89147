-- Targets up, targets and their ratio per job at each hourly step (newest 'up' sample within 2 hours).
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM samples WHERE metric = 'up' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))),
steps AS (SELECT t FROM generate_series(TIMESTAMPTZ '2026-03-29 06:00:00+00',
                                        TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 HOUR) g(t)),
hits AS (
  SELECT steps.t,
         array_to_string(list_transform(list_sort(map_entries(s.labels)),
                                        lambda e: e.key || '="' || e.value || '"'), ',') AS series,
         coalesce(s.labels['job'], '') AS job, s.ts, s.value
  FROM s JOIN steps ON s.ts BETWEEN steps.t - INTERVAL 2 HOUR AND steps.t),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY t, series ORDER BY ts DESC, value DESC) AS rn FROM hits)
SELECT t, job, sum(value) AS targets_up, count(*) AS targets, sum(value) / count(*) AS ratio
FROM newest WHERE rn = 1 GROUP BY t, job
