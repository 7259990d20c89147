-- Used share of the root filesystem of job node, to the nearest tenth, per series and hourly step.
WITH steps AS (SELECT t FROM generate_series(TIMESTAMPTZ '2026-03-29 06:00:00+00',
                                        TIMESTAMPTZ '2026-03-31 00:00:00+00', INTERVAL 1 HOUR) g(t)),
free AS (
  SELECT t, series, labels, value FROM (
    SELECT steps.t,
           array_to_string(list_transform(list_sort(map_entries(s.labels)),
                                          lambda e: e.key || '="' || e.value || '"'), ',') AS series,
           s.labels, s.ts, s.value,
           row_number() OVER (PARTITION BY steps.t, s.labels ORDER BY s.ts DESC, s.value DESC) AS rn
    FROM (SELECT DISTINCT metric, labels, ts, value FROM samples
          WHERE metric = 'node_filesystem_free_bytes' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) AND coalesce(labels['mountpoint'], '') = '/' AND coalesce(labels['job'], '') = 'node') s
    JOIN steps ON s.ts BETWEEN steps.t - INTERVAL 2 HOUR AND steps.t)
  WHERE rn = 1),
size AS (
  SELECT t, series, labels, value FROM (
    SELECT steps.t,
           array_to_string(list_transform(list_sort(map_entries(s.labels)),
                                          lambda e: e.key || '="' || e.value || '"'), ',') AS series,
           s.labels, s.ts, s.value,
           row_number() OVER (PARTITION BY steps.t, s.labels ORDER BY s.ts DESC, s.value DESC) AS rn
    FROM (SELECT DISTINCT metric, labels, ts, value FROM samples
          WHERE metric = 'node_filesystem_size_bytes' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) AND coalesce(labels['mountpoint'], '') = '/' AND coalesce(labels['job'], '') = 'node') s
    JOIN steps ON s.ts BETWEEN steps.t - INTERVAL 2 HOUR AND steps.t)
  WHERE rn = 1)
SELECT f.t, f.series,
       CASE WHEN s.value = 0 THEN NULL
            ELSE floor(100.0 * (1.0 - f.value / s.value) * 10.0 + 0.5) / 10.0 END AS value
FROM free f JOIN size s ON f.t = s.t AND f.series = s.series
