-- include: _marked
-- include: _cleaned
SELECT row_ord, id, title, overview, genres, keywords, original_language, popularity, poster_path
FROM cleaned
