-- Per UTC date from 2026-03-01 to 2026-03-31 (as_of 2026-03-31 00:00 UTC, 30 days back).
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
       count(*) AS movements,
       count(*) FILTER (WHERE kind = 'entrada') AS entradas,
       count(*) FILTER (WHERE kind = 'saida') AS saidas,
       count(*) FILTER (WHERE kind = 'ajuste') AS ajustes,
       CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'entrada'), 0) AS BIGINT) AS units_in,
       CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'saida'), 0) AS BIGINT) AS units_out,
       CAST(sum(CASE WHEN kind = 'entrada' THEN quantity ELSE -quantity END) AS BIGINT) AS day_balance,
       CAST(sum(quantity_after - quantity_before) AS BIGINT) AS net_change
FROM movements
WHERE created_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
GROUP BY 1
