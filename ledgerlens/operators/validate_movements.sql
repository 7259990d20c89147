-- Broken request rules of each distinct movement request, in rule order.
WITH r AS (SELECT DISTINCT * FROM movement_requests),
e AS (
  SELECT seq, list_filter([
    CASE WHEN product_id IS NULL THEN 'product_id:required' END,
    CASE WHEN kind IS NULL THEN 'kind:required' END,
    CASE WHEN kind NOT IN ('entrada', 'saida', 'ajuste') THEN 'kind:invalid' END,
    CASE WHEN quantity IS NULL THEN 'quantity:required' END,
    CASE WHEN quantity < 1 OR quantity > 999999 THEN 'quantity:range' END,
    CASE WHEN length(reason) > 200 THEN 'reason:max' END,
    CASE WHEN actor = '' THEN 'actor:empty' END,
    CASE WHEN length(actor) > 50 THEN 'actor:max' END], lambda x: x IS NOT NULL) AS errors
  FROM r)
SELECT seq, len(errors) = 0 AS valid, errors FROM e
