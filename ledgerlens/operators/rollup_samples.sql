-- Samples of every series by hour, with the growth of counters.
WITH rows AS (
  SELECT metric, array_to_string(list_transform(list_sort(map_keys(labels)), lambda k: k || '="' || coalesce(labels[k], '') || '"'), ',') AS series, ts, max(value) AS value
  FROM samples WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) GROUP BY ALL),
grown AS (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY ts) AS before FROM rows)
SELECT metric, series, date_trunc('hour', ts) AS hour, count(*) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       arg_max(value, ts) AS last_value,
       CASE WHEN metric LIKE '%\_total' ESCAPE '\' THEN sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS increase
FROM grown GROUP BY metric, series, date_trunc('hour', ts)
