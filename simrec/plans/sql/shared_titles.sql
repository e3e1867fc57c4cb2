-- include: _marked
-- include: _cleaned
-- include: _items
SELECT t.title, t.n_items, s.id AS seed_id
FROM (SELECT title, count(*) AS n_items FROM items WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2) t
JOIN title_seed s ON t.title = s.title
