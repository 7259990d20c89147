-- Code prefix of each category: fixed names first, else the first two ASCII letters, else PR.
SELECT id, name,
  CASE
    WHEN lower(name) IN ('informatica') OR strip_accents(lower(name)) = 'informatica' THEN 'TI'
    WHEN lower(name) IN ('eletrico') OR strip_accents(lower(name)) = 'eletrico' THEN 'EL'
    WHEN lower(name) IN ('escritorio') OR strip_accents(lower(name)) = 'escritorio' THEN 'ES'
    WHEN lower(name) IN ('ferramentas') OR strip_accents(lower(name)) = 'ferramentas' THEN 'FE'
    WHEN lower(name) IN ('limpeza') OR strip_accents(lower(name)) = 'limpeza' THEN 'LI'
    WHEN length(regexp_replace(name, '[^A-Za-z]', '', 'g')) > 0
      THEN upper(substring(regexp_replace(name, '[^A-Za-z]', '', 'g'), 1, 2))
    ELSE 'PR' END AS prefix
FROM categories
