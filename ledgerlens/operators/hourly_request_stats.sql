-- Per UTC hour and instance over distinct requests.
WITH r AS (SELECT DISTINCT * FROM http_requests)
SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, instance, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (WHERE duration_s > 1.0) AS slow,
       100.0 * count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_percent
FROM r GROUP BY 1, 2
