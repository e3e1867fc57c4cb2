"""Text rules as JVM-side column expressions (no Python UDFs).

Tag cells hold a serialized list of records such as ``[{"id": 18, "name": "Drama"}]``.  A cell
yields tags only when the whole list is well formed: it starts with ``[``, ends with ``]``, parses
as a JSON array (single quotes allowed around strings) and every element is a record whose
``name`` is a string.  Anything else -- a plain ``Drama, Crime`` list, truncated text, a trailing
comma, a record without a name or with a numeric name -- yields no tags at all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from simrec.config import (
    ENGLISH_STOP_WORDS,
    LINK_PREFIX,
    NA_MARKERS,
    POSTER_PREFIX,
    STRIP_PATTERN,
    TOKEN_PATTERN,
)

_TAG_SCHEMA = "array<struct<name:variant>>"
_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c, markers: Iterable[str] = NA_MARKERS) -> Column:
    """Null when the cell is null or exactly equals a missing-value marker, else the cell."""
    c = _col(c)
    return F.when(~c.isin(list(markers)), c)


def nan_to_null(c) -> Column:
    """A NaN double becomes null; Spark would otherwise sort NaN above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def _bracketed(c: Column) -> Column:
    return c.startswith("[") & c.endswith("]")


def decode_tag_cell(c) -> Column:
    """The cell decoded as an array of records with a variant ``name``, or null.

    The decoder stops at the end of a value, so text after the array would pass unseen.  As a field
    and as the only element of an outer array the cell must fill its place entirely."""
    c = _col(c)
    field = F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), f"struct<a:{_TAG_SCHEMA}>", _JSON_OPTIONS)
    outer = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{_TAG_SCHEMA}>", _JSON_OPTIONS)
    return F.when(F.size(outer) == 1, field["a"])


def tags_from_records(c, records) -> Column:
    """Tag list from a cell and its decoded records (see ``decode_tag_cell``).

    Kept apart from the decoding so a plan can decode each cell once in one projection and
    read the records several times in the next."""
    c, records = _col(c), _col(records)
    well_formed = (
        c.isNotNull()
        & _bracketed(c)
        & records.isNotNull()
        & F.forall(
            records,
            lambda r: r.isNotNull()
            & r["name"].isNotNull()
            & (F.schema_of_variant(r["name"]) == F.lit("STRING")),
        )
    )
    names = F.transform(
        records, lambda r: F.lower(F.replace(r["name"].cast("string"), F.lit(" "), F.lit("")))
    )
    return F.when(well_formed, names).otherwise(F.array().cast("array<string>"))


def parse_tag_cell(c) -> Column:
    """Tag list of one serialized cell: names without U+0020 spaces, lower-cased, in order.

    Returns an empty array for a missing or malformed cell (see the module docstring)."""
    return tags_from_records(c, decode_tag_cell(c))


def tag_cell_is_empty_array(c) -> Column:
    """True when the cell is a well-formed JSON array with no elements, such as ``[]`` or ``[ ]``."""
    c = _col(c)
    records = decode_tag_cell(c)
    return F.coalesce(_bracketed(c) & records.isNotNull() & (F.size(records) == 0), F.lit(False))


def tags_text(tags) -> Column:
    """Tags joined by single spaces; an empty list gives the empty string."""
    return F.array_join(_col(tags), " ")


def lower_text(c) -> Column:
    """Unicode default lower-casing; a missing value becomes the empty string."""
    return F.coalesce(F.lower(_col(c)), F.lit(""))


def tokenize(c) -> Column:
    """Word tokens of a text: lower-case it, then take every maximal run of two or more
    Unicode letters, digits or underscores, left to right, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats (so counts survive)."""
    words = list(stop_words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def strip_title(c) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def poster_url(path) -> Column:
    """Poster address, or the empty string without a poster path."""
    return F.coalesce(F.concat(F.lit(POSTER_PREFIX), _col(path)), F.lit(""))


def movie_link(movie_id) -> Column:
    """Detail page address of a movie id."""
    return F.concat(F.lit(LINK_PREFIX), _col(movie_id).cast("string"))
