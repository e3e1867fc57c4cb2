-- include: _marked
-- include: _cleaned
-- include: _items
-- include: _requests
SELECT r.request_id,
  CASE WHEN r.title IS NULL OR r.title = '' THEN 'Please provide movie name'
       ELSE '''' || r.title || ''' not found in database.' END AS error
FROM requests r LEFT JOIN title_seed s ON r.title = s.title
WHERE r.title IS NULL OR r.title = '' OR s.id IS NULL
