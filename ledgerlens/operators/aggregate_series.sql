-- Sum of 'up' per job and hourly step (newest sample of each series within 2 hours).
WITH steps AS (SELECT t FROM generate_series(TIMESTAMPTZ '2026-03-29 06:00:00+00',
                                        TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 HOUR) g(t)),
up AS (
  SELECT t, series, labels, value FROM (
    SELECT steps.t,
           array_to_string(list_transform(list_sort(map_entries(s.labels)),
                                          lambda e: e.key || '="' || e.value || '"'), ',') AS series,
           s.labels, s.ts, s.value,
           row_number() OVER (PARTITION BY steps.t, s.labels ORDER BY s.ts DESC, s.value DESC) AS rn
    FROM (SELECT DISTINCT metric, labels, ts, value FROM samples
          WHERE metric = 'up' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))) s
    JOIN steps ON s.ts BETWEEN steps.t - INTERVAL 2 HOUR AND steps.t)
  WHERE rn = 1)
SELECT t, coalesce(labels['job'], '') AS job, sum(value) AS value FROM up GROUP BY 1, 2
