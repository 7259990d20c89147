-- Rows breaking each stored-table rule.
SELECT 'categories' AS table_name, 'name_length' AS rule, count(*) FILTER (WHERE length(name) > 50) AS rows FROM categories
UNION ALL SELECT 'categories', 'color_format', count(*) FILTER (WHERE NOT regexp_full_match(color, '#[0-9a-fA-F]{6}')) FROM categories
UNION ALL SELECT 'products', 'code_format', count(*) FILTER (WHERE NOT regexp_full_match(code, '[A-Z0-9-]{4,20}')) FROM products
UNION ALL SELECT 'products', 'name_length', count(*) FILTER (WHERE length(name) > 100) FROM products
UNION ALL SELECT 'products', 'location_length', count(*) FILTER (WHERE length(location) > 60) FROM products
UNION ALL SELECT 'products', 'unit_list', count(*) FILTER (WHERE unit NOT IN ('un', 'cx', 'rolo', 'kg', 'lt', 'm')) FROM products
UNION ALL SELECT 'products', 'quantity_nonnegative', count(*) FILTER (WHERE quantity < 0) FROM products
UNION ALL SELECT 'products', 'min_quantity_nonnegative', count(*) FILTER (WHERE min_quantity < 0) FROM products
UNION ALL SELECT 'products', 'unit_cost_nonnegative', count(*) FILTER (WHERE unit_cost < 0) FROM products
UNION ALL SELECT 'movements', 'kind_list', count(*) FILTER (WHERE kind NOT IN ('entrada', 'saida', 'ajuste')) FROM movements
UNION ALL SELECT 'movements', 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM movements
UNION ALL SELECT 'movements', 'quantity_before_nonnegative', count(*) FILTER (WHERE quantity_before < 0) FROM movements
UNION ALL SELECT 'movements', 'quantity_after_nonnegative', count(*) FILTER (WHERE quantity_after < 0) FROM movements
UNION ALL SELECT 'movements', 'reason_length', count(*) FILTER (WHERE length(reason) > 200) FROM movements
UNION ALL SELECT 'movements', 'actor_length', count(*) FILTER (WHERE length(actor) > 80) FROM movements
UNION ALL SELECT 'audit_log', 'action_list', count(*) FILTER (WHERE action NOT IN ('INSERT', 'UPDATE', 'DELETE')) FROM audit_log
UNION ALL SELECT 'audit_log', 'table_name_length', count(*) FILTER (WHERE length(table_name) > 50) FROM audit_log
UNION ALL SELECT 'audit_log', 'actor_length', count(*) FILTER (WHERE length(actor) > 80) FROM audit_log
