"""Content-based movie similarity on Spark.

The package cleans a raw movie catalog, merges each movie's overview, genre tags and
keyword tags into one text (the "soup"), fits TF-IDF vectors and answers "which movies are
most like this one?" by exact cosine similarity, for one title, a log of requests or the
whole catalog.  Every step is a DataFrame-in, DataFrame-out function, and a built model is
a set of Parquet tables.
"""

from simrec.config import DEPLOYED, STAGED, Preset

__all__ = ["DEPLOYED", "STAGED", "Preset"]
