"""Presets, schemas and the fixed value lists the pipeline must reproduce exactly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Text cells equal to one of these strings (case-sensitive, untrimmed) are missing values.
# This is the default missing-value list of the pandas CSV reader: the empty string and 18 markers.
NA_MARKERS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 318 English stop words of the scikit-learn "english" list, in its alphabetical order.
ENGLISH_STOP_WORDS: tuple[str, ...] = tuple(
    """
a about above across after afterwards again against all almost alone along already also although
always am among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere
are around as at back be became because become becomes becoming been before beforehand behind being
below beside besides between beyond bill both bottom but by call can cannot cant co con could
couldnt cry de describe detail do done down due during each eg eight either eleven else elsewhere
empty enough etc even ever every everyone everything everywhere except few fifteen fifty fill find
fire first five for former formerly forty found four from front full further get give go had has
hasnt have he hence her here hereafter hereby herein hereupon hers herself him himself his how
however hundred i ie if in inc indeed interest into is it its itself keep last latter latterly least
less ltd made many may me meanwhile might mill mine more moreover most mostly move much must my
myself name namely neither never nevertheless next nine no nobody none noone nor not nothing now
nowhere of off often on once one only onto or other others otherwise our ours ourselves out over own
part per perhaps please put rather re same see seem seemed seeming seems serious several she should
show side since sincere six sixty so some somehow someone something sometime sometimes somewhere
still such system take ten than that the their them themselves then thence there thereafter thereby
therefore therein thereupon these they thick thin third this those though three through throughout
thru thus to together too top toward towards twelve twenty two un under until up upon us very via
was we well were what whatever when whence whenever where whereafter whereas whereby wherein
whereupon wherever whether which while whither who whoever whole whom whose why will with within
without would yet you your yours yourself yourselves
""".split()
)

# Display addresses of the movie database the catalog comes from.
POSTER_PREFIX = "https://image.tmdb.org/t/p/w500"
LINK_PREFIX = "https://www.themoviedb.org/movie/"

# Error texts of the recommend endpoint.
MISSING_TITLE_ERROR = "Please provide movie name"
STAGED_NOT_FOUND_ERROR = "Movie not found in database"
DEPLOYED_NOT_FOUND_FORMAT = "'%s' not found in database."

# Token pattern: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Leading or trailing Unicode White_Space plus the information separators U+001C..U+001F,
# the characters Python's str.strip() removes.
STRIP_PATTERN = r"(?U)\A[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"

TEXT_COLUMNS = ("title", "overview", "genres", "keywords", "original_language", "poster_path")

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("row_ord", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("poster_path", T.StringType()),
    ]
)
CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Preset:
    """How one variant of the pipeline builds and serves its model.

    deployed: the one-shot build of the web service; keeps the most popular movies only.
    staged:   the step-by-step scripts; index every cleaned movie with a larger vocabulary.
    """

    name: str
    row_cap: int | None
    max_features: int
    soup_order: tuple[str, ...]
    strip_query: bool
    seed_by_popularity: bool
    top_n: int = 10

    def not_found_error(self, title_col):
        from pyspark.sql import functions as F

        if self.name == "deployed":
            return F.format_string(DEPLOYED_NOT_FOUND_FORMAT, title_col)
        return F.lit(STAGED_NOT_FOUND_ERROR)


DEPLOYED = Preset(
    name="deployed",
    row_cap=60_000,
    max_features=30_000,
    soup_order=("overview", "genres", "keywords"),
    strip_query=False,
    seed_by_popularity=True,
)

STAGED = Preset(
    name="staged",
    row_cap=None,
    max_features=50_000,
    soup_order=("genres", "keywords", "overview"),
    strip_query=True,
    seed_by_popularity=False,
)

PRESETS = {p.name: p for p in (DEPLOYED, STAGED)}
