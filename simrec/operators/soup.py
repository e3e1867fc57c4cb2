"""Text features: tag lists and the "soup" text that TF-IDF vectorizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions import (
    decode_tag_cell,
    lower_text,
    parse_tag_cell,
    tag_cell_is_empty_array,
    tags_from_records,
    tags_text,
)


def with_tags(cleaned: DataFrame) -> DataFrame:
    """The rows with genre_tags and keyword_tags added.

    Each cell is decoded once, in its own projection; the tag rules then read the decoded
    records several times without decoding again."""
    decoded = cleaned.select(
        "*",
        decode_tag_cell("genres").alias("_genre_records"),
        decode_tag_cell("keywords").alias("_keyword_records"),
    )
    return decoded.select(
        *cleaned.columns,
        tags_from_records("genres", "_genre_records").alias("genre_tags"),
        tags_from_records("keywords", "_keyword_records").alias("keyword_tags"),
    )


def parse_tags(cleaned: DataFrame) -> DataFrame:
    """id, genre_tags, keyword_tags: the decoded, normalized tag lists of each movie."""
    return with_tags(cleaned).select("id", "genre_tags", "keyword_tags")


def with_soup(cleaned: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The cleaned rows with a ``soup`` column added: the overview (lower-cased) and the two
    tag lists (joined by spaces) in the given order, separated by single spaces.

    The parts are strings, so both separators stay even when a tag list is empty."""
    tagged = with_tags(cleaned)
    parts = {
        "overview": lower_text("overview"),
        "genres": tags_text("genre_tags"),
        "keywords": tags_text("keyword_tags"),
    }
    return tagged.select(*cleaned.columns, F.concat_ws(" ", *[parts[p] for p in order]).alias("soup"))


def soup_table(cleaned: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The staged soup table: id, title, soup, poster_path, popularity."""
    return with_soup(cleaned, order).select("id", "title", "soup", "poster_path", "popularity")


def tag_parse_failures(cleaned: DataFrame) -> DataFrame:
    """Tag cells holding text that yields no tags (not counting well-formed empty arrays).

    Such cells silently drop a movie's genres or keywords from its vector."""
    cells = cleaned.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("genres").alias("column"), F.col("genres").alias("cell")),
                F.struct(F.lit("keywords").alias("column"), F.col("keywords").alias("cell")),
            )
        ).alias("c"),
    ).select("id", "c.column", "c.cell")
    failing = (
        F.col("cell").isNotNull()
        & (F.size(parse_tag_cell("cell")) == 0)
        & ~tag_cell_is_empty_array("cell")
    )
    return cells.where(failing)
