-- Share of requests within one second per path and hour, against a target of 99 percent.
SELECT path, date_trunc('hour', ts) AS hour, count(*) AS requests, count(*) FILTER (duration_s <= 1.0) AS within,
       count(*) FILTER (duration_s <= 1.0) / count(*) AS share, count(*) FILTER (duration_s <= 1.0) / count(*) < 0.99 AS missed
FROM (SELECT DISTINCT * FROM http_requests) GROUP BY ALL
