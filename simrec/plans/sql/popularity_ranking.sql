-- include: _marked
-- include: _cleaned
-- include: _items
SELECT CAST(popularity_rank AS INTEGER) AS popularity_rank, id, popularity
FROM ranked WHERE popularity_rank <= 60000
