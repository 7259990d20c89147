-- The ledger as display text.
SELECT m.id, p.code, p.name,
  CASE m.kind WHEN 'entrada' THEN '+' || m.quantity WHEN 'saida' THEN '-' || m.quantity
              WHEN 'ajuste' THEN '→' || m.quantity_after END AS change,
  CASE m.kind WHEN 'entrada' THEN 'Entrada' WHEN 'saida' THEN 'Saída' WHEN 'ajuste' THEN 'Ajuste'
              ELSE upper(m.kind) END AS kind_label,
  strftime(timezone('UTC', m.created_at), '%d/%m/%Y, %H:%M:%S') AS when_text,
  CASE WHEN m.reason IS NULL OR m.reason = '' THEN '—' ELSE m.reason END AS reason,
  CASE WHEN m.actor IS NULL OR m.actor = '' THEN '—' ELSE m.actor END AS actor
FROM movements m JOIN products p ON p.id = m.product_id
