-- Product requests cleaned as a lenient import does.
SELECT DISTINCT seq,
  regexp_replace(upper(coalesce(code, '')), '[^A-Z0-9-]', '', 'g') AS code,
  substring(regexp_replace(coalesce(name, ''), '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g'), 1, 500) AS name,
  substring(regexp_replace(coalesce(description, ''), '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g'), 1, 500) AS description,
  substring(regexp_replace(coalesce(location, ''), '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g'), 1, 500) AS location,
  coalesce(quantity, 0) AS quantity, coalesce(min_quantity, 0) AS min_quantity,
  coalesce(unit_cost, CAST(0 AS DECIMAL(10, 2))) AS unit_cost
FROM product_requests
