-- include: _marked
-- include: _cleaned
-- include: _items
SELECT id, title,
  coalesce('https://image.tmdb.org/t/p/w500' || poster_path, '') AS poster,
  'https://www.themoviedb.org/movie/' || CAST(id AS VARCHAR) AS link
FROM items
