-- Distinct requests slower than 1 second.
SELECT DISTINCT * FROM http_requests WHERE duration_s > 1.0
