"""Column expressions: every per-row rule of the pipeline as a built-in Spark expression."""

from simrec.functions.text import (
    decode_tag_cell,
    lower_text,
    missing_to_null,
    movie_link,
    nan_to_null,
    parse_tag_cell,
    poster_url,
    remove_stop_words,
    strip_title,
    tag_cell_is_empty_array,
    tags_from_records,
    tags_text,
    tokenize,
)

__all__ = [
    "decode_tag_cell",
    "lower_text",
    "missing_to_null",
    "movie_link",
    "nan_to_null",
    "parse_tag_cell",
    "poster_url",
    "remove_stop_words",
    "strip_title",
    "tag_cell_is_empty_array",
    "tags_from_records",
    "tags_text",
    "tokenize",
]
