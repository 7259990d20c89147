-- The active catalog as display text: HTML-escaped text, Brazilian money, dashes for missing values.
WITH esc AS (
  SELECT p.id, p.code, p.name, p.location, p.unit_cost, c.name AS cat
  FROM products p LEFT JOIN categories c ON c.id = p.category_id WHERE p.active)
SELECT id,
  replace(replace(replace(replace(replace(replace(code, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '/', '&#x2F;') AS code_html,
  replace(replace(replace(replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '/', '&#x2F;') AS name_html,
  coalesce(replace(replace(replace(replace(replace(replace(cat, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '/', '&#x2F;'), '—') AS category,
  CASE WHEN location IS NULL OR location = '' THEN '—'
       ELSE replace(replace(replace(replace(replace(replace(location, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '/', '&#x2F;') END AS location,
  'R$ ' || translate(format('{:,.2f}', CAST(unit_cost AS DOUBLE)), ',.', '.,') AS cost_text
FROM esc
