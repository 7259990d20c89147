-- Each movement of a known product with code, name, UTC date and hour, and a kind icon.
SELECT m.id, m.product_id, p.code, p.name, m.kind, m.quantity, m.quantity_before, m.quantity_after,
       m.reason, m.actor, m.created_at,
       CAST(timezone('UTC', m.created_at) AS DATE) AS date,
       CAST(hour(timezone('UTC', m.created_at)) AS INTEGER) AS hour,
       CASE m.kind WHEN 'entrada' THEN '📥' WHEN 'saida' THEN '📤' WHEN 'ajuste' THEN '⚖️' END AS icon
FROM movements m JOIN products p ON p.id = m.product_id
