markers(m) AS (
  SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                 '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
),
marked AS (
  SELECT row_ord, id,
    CASE WHEN title IN (SELECT m FROM markers) THEN NULL ELSE title END AS title,
    CASE WHEN overview IN (SELECT m FROM markers) THEN NULL ELSE overview END AS overview,
    CASE WHEN genres IN (SELECT m FROM markers) THEN NULL ELSE genres END AS genres,
    CASE WHEN keywords IN (SELECT m FROM markers) THEN NULL ELSE keywords END AS keywords,
    CASE WHEN original_language IN (SELECT m FROM markers) THEN NULL ELSE original_language END AS original_language,
    CASE WHEN isnan(popularity) THEN NULL ELSE popularity END AS popularity,
    CASE WHEN poster_path IN (SELECT m FROM markers) THEN NULL ELSE poster_path END AS poster_path
  FROM movie_catalog
)
