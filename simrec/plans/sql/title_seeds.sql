-- include: _marked
-- include: _cleaned
-- include: _items
SELECT title, id FROM title_seed
