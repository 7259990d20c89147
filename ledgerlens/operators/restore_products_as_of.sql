-- The catalog as the audit log tells it for March 16.
WITH log AS (SELECT *, created_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00' AS early FROM audit_log WHERE table_name = 'produtos'),
told AS (
  SELECT record_id, CASE WHEN early AND action <> 'DELETE' THEN new_data WHEN NOT early AND action <> 'INSERT' THEN old_data END AS image
  FROM log
  WHERE CASE WHEN early THEN action = 'DELETE' OR new_data IS NOT NULL ELSE action = 'INSERT' OR old_data IS NOT NULL END
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY early DESC,
                             CASE WHEN early THEN -epoch_us(created_at) ELSE epoch_us(created_at) END, CASE WHEN early THEN -id ELSE id END) = 1)
SELECT record_id AS id, image ->> 'codigo' AS code, image ->> 'nome' AS name, image ->> 'descricao' AS description,
       CAST(image ->> 'categoria_id' AS BIGINT) AS category_id, image ->> 'unidade' AS unit, CAST(image ->> 'quantidade' AS INTEGER) AS quantity,
       CAST(image ->> 'qtd_minima' AS INTEGER) AS min_quantity, CAST(image ->> 'preco_custo' AS DECIMAL(10, 2)) AS unit_cost,
       image ->> 'localizacao' AS location, CAST(image ->> 'ativo' AS BOOLEAN) AS active,
       CAST(image ->> 'criado_em' AS TIMESTAMPTZ) AS created_at, CAST(image ->> 'atualizado_em' AS TIMESTAMPTZ) AS updated_at
FROM told WHERE image IS NOT NULL
UNION ALL
SELECT * FROM products WHERE created_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND id NOT IN (SELECT record_id FROM told)
