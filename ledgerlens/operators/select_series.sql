-- Distinct request-counter samples with a 5xx status outside /metrics.
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM samples WHERE metric = 'app_http_requests_total')
SELECT metric,
       array_to_string(list_transform(list_sort(map_entries(labels)),
                                      lambda e: e.key || '="' || e.value || '"'), ',') AS series,
       ts, value
FROM s
WHERE regexp_full_match(coalesce(labels['status'], ''), '5..') AND coalesce(labels['path'], '') <> '/metrics'
