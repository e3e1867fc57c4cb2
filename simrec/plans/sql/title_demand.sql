-- include: _marked
-- include: _cleaned
-- include: _items
-- include: _requests
SELECT r.title, count(*) AS n_requests,
  CASE WHEN r.title IS NULL OR r.title = '' THEN 'missing'
       WHEN max(s.id) IS NOT NULL THEN 'resolved' ELSE 'not_found' END AS outcome
FROM requests r LEFT JOIN title_seed s ON r.title = s.title
GROUP BY r.title
