-- Fill percent, level and badge of each active product's stock gauge.
SELECT id,
       CASE WHEN min_quantity > 0
            THEN least(CAST(quantity AS DOUBLE) * 100.0 / (CAST(min_quantity AS DOUBLE) * 2.0), 100.0)
            ELSE 100.0 END AS fill_percent,
       CASE WHEN quantity <= 0 THEN 'bad' WHEN quantity <= min_quantity THEN 'warn' ELSE 'ok' END AS level,
       CASE WHEN quantity <= 0 THEN 'ZERADO' WHEN quantity <= min_quantity THEN 'BAIXO' END AS badge
FROM products WHERE active
