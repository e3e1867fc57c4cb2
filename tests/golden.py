"""A six-movie catalog whose model can be worked out by hand, and its expected values."""

import os

from simrec.config import CATALOG_SCHEMA


def tag(name):
    return '[{"id": 1, "name": "%s"}]' % name


# row_ord, id, title, overview, genres, keywords, language, popularity, poster_path
ROWS = [
    (0, 1, "Alpha", "The robot dreams of a robot", tag("Science Fiction"), None, "en", 50.0, "/a.jpg"),
    (1, 2, "Beta", "A robot heist", tag("Science Fiction"), tag("Time Travel"), "en", 40.0, None),
    (2, 2, "Beta Again", "Ignored", None, None, "en", 99.0, None),
    (3, 3, None, "Ignored", None, None, "en", 1.0, None),
    (4, 3, "Gamma", "Café heist", None, None, "en", 10.0, "/c.jpg"),
    (5, 4, "Delta", "The robot dreams of a robot", tag("Science Fiction"), None, "en", 50.0, "/d.jpg"),
    (6, 5, "Empty", "It is what it is", None, None, "en", None, None),
    (7, 6, "Gamma", "Café romance", "Drama, Comedy", None, "en", 30.0, "/f.jpg"),
    (8, 7, "Silent", None, None, None, "en", 80.0, None),
]

IDF = {
    "robot": 1.559616, "sciencefiction": 1.559616,
    "café": 1.847298, "dreams": 1.847298, "heist": 1.847298,
    "romance": 2.252763, "timetravel": 2.252763,
}
CF_DF = {
    "robot": (5, 3), "sciencefiction": (3, 3), "café": (2, 2), "dreams": (2, 2), "heist": (2, 2),
    "romance": (1, 1), "timetravel": (1, 1),
}
WEIGHTS = {
    1: {"robot": 0.790388, "dreams": 0.468090, "sciencefiction": 0.395194},
    2: {"robot": 0.426816, "heist": 0.505545, "sciencefiction": 0.426816, "timetravel": 0.616507},
    3: {"café": 0.707107, "heist": 0.707107},
    4: {"robot": 0.790388, "dreams": 0.468090, "sciencefiction": 0.395194},
    5: {},
    6: {"café": 0.634086, "romance": 0.773262},
}
TOP3 = {
    1: [(4, 1.0), (2, 0.506025), (3, 0.0)],
    2: [(1, 0.506025), (4, 0.506025), (3, 0.357474)],
    3: [(6, 0.448367), (2, 0.357474), (1, 0.0)],
    4: [(1, 1.0), (2, 0.506025), (3, 0.0)],
    5: [(1, 0.0), (2, 0.0), (3, 0.0)],
    6: [(3, 0.448367), (1, 0.0), (2, 0.0)],
}
# request_id, title (made up for the test), expected deployed seed, expected staged seed
REQUESTS = [
    (1, "Alpha", 1, 1),
    (2, "Gamma", 6, 3),
    (3, " Alpha\t", None, 1),
    (4, "alpha", None, None),
    (5, "Silent", None, None),
    (6, " ", None, None),
    (7, "", None, None),
    (8, None, None, None),
]


def write_folder(spark, folder):
    """Write the golden catalog and request log as a table folder."""
    spark.createDataFrame(ROWS, CATALOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "movie_catalog.parquet"))
    log = [(rid, title, f"2026-06-01 00:00:0{rid}", f"2026-06-01 00:00:1{rid}") for rid, title, _, _ in REQUESTS]
    # Repeated delivery of request 1, arriving later.
    log.append((1, "Alpha", "2026-06-01 00:00:01", "2026-06-01 00:05:00"))
    (spark.createDataFrame(log, "request_id long, title string, requested_at string, received_at string")
     .selectExpr("request_id", "title", "cast(requested_at as timestamp) requested_at",
                 "cast(received_at as timestamp) received_at")
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "title_requests.parquet")))
