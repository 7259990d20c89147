-- Products that lose their category when categories 12 and 15 are removed.
SELECT id, category_id AS old_category_id, CAST(NULL AS BIGINT) AS category_id,
       TIMESTAMPTZ '2026-03-31 00:00:00+00' AS updated_at
FROM products WHERE category_id IN (12, 15)
