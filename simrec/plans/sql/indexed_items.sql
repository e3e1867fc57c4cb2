-- include: _marked
-- include: _cleaned
-- include: _items
SELECT id, title, poster_path, popularity, row_ord FROM items
