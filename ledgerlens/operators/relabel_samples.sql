-- Distinct samples with instance set to monitor-host on job node, then env=prod on every sample.
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM samples),
r AS (
  SELECT metric, ts, value,
         CASE WHEN labels['job'] = 'node'
              THEN map_concat(map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'instance')),
                              MAP {'instance': 'monitor-host'})
              ELSE labels END AS l
  FROM s),
e AS (SELECT metric, ts, value,
             map_concat(map_from_entries(list_filter(map_entries(l), lambda x: x.key <> 'env')),
                        MAP {'env': 'prod'}) AS l
      FROM r)
SELECT metric,
       array_to_string(list_transform(list_sort(map_entries(l)),
                                      lambda x: x.key || '="' || x.value || '"'), ',') AS series,
       ts, value
FROM e
