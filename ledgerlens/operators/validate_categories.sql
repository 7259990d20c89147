-- Broken request rules of each category request, in rule order.
WITH e AS (
  SELECT seq, list_filter([
    CASE WHEN name IS NULL THEN 'name:required' END,
    CASE WHEN length(name) < 2 OR length(name) > 50 THEN 'name:length' END,
    CASE WHEN NOT regexp_full_match(color, '#[0-9a-fA-F]{6}') THEN 'color:pattern' END],
    lambda x: x IS NOT NULL) AS errors
  FROM category_requests)
SELECT seq, len(errors) = 0 AS valid, errors FROM e
