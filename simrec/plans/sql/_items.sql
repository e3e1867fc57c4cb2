ranked AS (
  SELECT *, row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS popularity_rank
  FROM cleaned
),
items AS (
  SELECT id, title, poster_path, popularity, row_ord FROM ranked WHERE popularity_rank <= 60000
),
title_seed AS (
  SELECT title, id FROM (
    SELECT title, id, row_number() OVER (PARTITION BY title ORDER BY popularity DESC NULLS LAST, id) AS rn
    FROM items WHERE title IS NOT NULL
  ) WHERE rn = 1
)
