-- include: _marked
-- include: _cleaned
-- include: _requests
WITH keyed AS (
  SELECT request_id, title,
    regexp_replace(title,
      '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g') AS stripped
  FROM requests
)
SELECT k.request_id,
  CASE WHEN k.title IS NULL OR k.title = '' THEN 'Please provide movie name'
       ELSE 'Movie not found in database' END AS error
FROM keyed k
WHERE k.title IS NULL OR k.title = ''
   OR k.stripped NOT IN (SELECT title FROM cleaned WHERE title IS NOT NULL)
