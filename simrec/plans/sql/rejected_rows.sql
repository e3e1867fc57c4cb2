-- include: _marked
-- include: _cleaned
SELECT row_ord, id, reason FROM (
  SELECT m.row_ord, m.id,
    CASE WHEN m.title IS NULL THEN 'missing_title'
         WHEN m.overview IS NULL THEN 'missing_overview'
         WHEN m.id IS NULL THEN 'missing_id'
         WHEN f.row_ord IS NULL THEN 'repeated_id' END AS reason
  FROM marked m LEFT JOIN first_rows f ON m.row_ord = f.row_ord
) WHERE reason IS NOT NULL
