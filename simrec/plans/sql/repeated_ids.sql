-- include: _marked
-- include: _cleaned
SELECT r.id, r.n_rows, v.n_variants, f.row_ord AS kept_row_ord
FROM (SELECT id, count(*) AS n_rows FROM movie_catalog WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2) r
JOIN (
  SELECT id, count(*) AS n_variants FROM (
    SELECT DISTINCT id, title, overview, genres, keywords, original_language, popularity, poster_path
    FROM movie_catalog WHERE id IS NOT NULL
  ) GROUP BY id
) v ON r.id = v.id
LEFT JOIN first_rows f ON r.id = f.id
