-- Movement requests with the default actor and empty reasons made missing.
SELECT DISTINCT seq, coalesce(actor, 'web') AS actor, nullif(reason, '') AS reason
FROM movement_requests
