complete AS (
  SELECT * FROM marked WHERE title IS NOT NULL AND overview IS NOT NULL
),
first_rows AS (
  SELECT id, min(row_ord) AS row_ord FROM complete WHERE id IS NOT NULL GROUP BY id
),
cleaned AS (
  SELECT c.* FROM complete c WHERE c.row_ord IN (SELECT row_ord FROM first_rows)
)
