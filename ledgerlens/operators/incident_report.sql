-- Runs of hours with at least 5 percent failed requests, with restarts and targets down meanwhile.
WITH log AS (SELECT *, date_trunc('hour', ts) AS hour, status BETWEEN 500 AND 599 AS failed FROM (SELECT DISTINCT * FROM http_requests)),
red AS (
  SELECT hour, count(*) AS requests, count(*) FILTER (failed) AS errors, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run
  FROM log GROUP BY hour HAVING count(*) FILTER (failed) * 20 >= count(*)),
incidents AS (
  SELECT min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, CAST(sum(requests) AS BIGINT) AS requests,
         CAST(sum(errors) AS BIGINT) AS errors_5xx, max(errors * 100.0 / requests) AS peak_percent
  FROM red GROUP BY run),
routes AS (
  SELECT started_at, method || ' ' || array_to_string(list_transform(string_split(path, '/'), lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN ':id' ELSE s END), '/') AS route, count(*) AS n
  FROM log JOIN incidents ON ts >= started_at AND ts < ended_at WHERE failed GROUP BY ALL),
worst AS (SELECT started_at, route FROM routes QUALIFY row_number() OVER (PARTITION BY started_at ORDER BY n DESC, route) = 1),
seen AS (
  SELECT metric, array_to_string(list_transform(list_sort(map_keys(labels)), lambda k: k || '="' || coalesce(labels[k], '') || '"'), ',') AS series, ts, max(value) AS value
  FROM samples WHERE metric IN ('up', 'app_process_start_time_seconds') AND NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE)) GROUP BY ALL),
marked AS (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY ts) AS before FROM seen)
SELECT i.started_at, i.ended_at, i.requests, i.errors_5xx, CAST(i.peak_percent AS DOUBLE) AS peak_percent, w.route AS worst_route,
       count(*) FILTER (m.metric <> 'up' AND m.value <> m.before) AS restarts,
       count(DISTINCT m.series) FILTER (m.metric = 'up' AND m.value = 0) AS targets_down
FROM incidents i JOIN worst w ON w.started_at = i.started_at LEFT JOIN marked m ON m.ts >= i.started_at AND m.ts < i.ended_at
GROUP BY ALL
