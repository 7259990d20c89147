-- Movements whose opening balance differs from the previous movement's closing balance.
WITH chained AS (
  SELECT id, product_id, quantity_before,
         lag(id) OVER (PARTITION BY product_id ORDER BY id) AS previous_id,
         lag(quantity_after) OVER (PARTITION BY product_id ORDER BY id) AS expected_before
  FROM movements)
SELECT id, product_id, previous_id, expected_before, quantity_before FROM chained
WHERE previous_id IS NOT NULL AND expected_before <> quantity_before
