-- Active products whose name or code contains 'widget', case ignored.
SELECT id, code, name FROM products
WHERE active AND (name ILIKE '%widget%' OR code ILIKE '%widget%')
