-- All categories numbered in binary order of name, ties by id.
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position, id, name, color
FROM categories
