-- include: _marked
SELECT row_ord, id, title, overview, genres, keywords, original_language, popularity, poster_path
FROM marked WHERE title IS NOT NULL AND overview IS NOT NULL
