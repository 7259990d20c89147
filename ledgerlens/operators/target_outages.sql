-- Runs of zero 'up' samples per series.
WITH rendered AS (
  SELECT array_to_string(list_transform(list_sort(map_keys(labels)), lambda k: k || '="' || coalesce(labels[k], '') || '"'), ',') AS series, ts, max(value) AS value
  FROM samples WHERE metric = 'up' AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) GROUP BY ALL),
numbered AS (
  SELECT *, lead(ts) OVER by_time AS next, row_number() OVER by_time - row_number() OVER (PARTITION BY series, value = 0 ORDER BY ts) AS run
  FROM rendered WINDOW by_time AS (PARTITION BY series ORDER BY ts))
SELECT series, min(ts) AS started_at, max(ts) AS last_down_at, CASE WHEN count(next) = count(*) THEN max(next) END AS recovered_at, count(*) AS down_samples
FROM numbered WHERE value = 0 GROUP BY series, run
