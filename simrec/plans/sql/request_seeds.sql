-- include: _marked
-- include: _cleaned
-- include: _items
-- include: _requests
WITH staged_seed AS (
  SELECT title, id FROM (
    SELECT title, id, row_number() OVER (PARTITION BY title ORDER BY row_ord, id) AS rn FROM cleaned
  ) WHERE rn = 1
),
keyed AS (
  SELECT request_id, title,
    regexp_replace(title,
      '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g') AS stripped
  FROM requests
)
SELECT k.request_id,
  CASE WHEN k.title IS NULL OR k.title = '' THEN NULL ELSE d.id END AS seed_deployed,
  CASE WHEN k.title IS NULL OR k.title = '' THEN NULL ELSE s.id END AS seed_staged
FROM keyed k
LEFT JOIN title_seed d ON k.title = d.title
LEFT JOIN staged_seed s ON k.stripped = s.title
