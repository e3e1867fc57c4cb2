"""Per-row rules: missing-value markers, tag cells, tokens, stop words, title stripping."""

import pytest
from pyspark.sql import functions as F

from simrec.config import ENGLISH_STOP_WORDS, NA_MARKERS
from simrec.functions import (
    missing_to_null,
    movie_link,
    parse_tag_cell,
    poster_url,
    remove_stop_words,
    strip_title,
    tag_cell_is_empty_array,
    tokenize,
)

# Tag cells made up for the test, malformed ones included on purpose.
TAG_CASES = [
    ('[{"id":1,"name":"Science Fiction"},{"id":2,"name":"Sci-Fi"}]', ["sciencefiction", "sci-fi"]),
    ("[{'id':1,'name':'Film Noir'}]", ["filmnoir"]),
    ("[{'name': \"Schindler's List\"}]", ["schindler'slist"]),
    ('[{"name": "caf\\u00e9 Noir"}]', ["cafénoir"]),
    ('[{"name":"A"},{"name":"A"}]', ["a", "a"]),
    ('[{"name":"A","x":null}]', ["a"]),
    (None, []),
    ("[]", []),
    ("[ ]", []),
    ("Action, Science Fiction", []),
    ('["Action"]', []),
    ('[{"name":"A"}', []),
    ('[{"name":"A"},{"id":2}]', []),
    ('[{"name":"A"},3]', []),
    ('[{"name":5}]', []),
    ('[{"name":null}]', []),
    ('[{"name":true}]', []),
    ('[{"name":["a"]}]', []),
    ('{"name":"Solo"}', []),
    ('[{"name":"A"}] junk', []),
    ("[{'name':'A','x':None}]", []),
    ('[{"name":"A"},]', []),
]


def test_tag_cells(spark):
    df = spark.createDataFrame([(c,) for c, _ in TAG_CASES], "c string")
    got = [list(r[0]) for r in df.select(parse_tag_cell("c")).collect()]
    assert got == [want for _, want in TAG_CASES]


def test_empty_array_cells(spark):
    cells = ["[]", "[ ]", "[{}]", "Drama", None, '[{"name":"A"}]']
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(tag_cell_is_empty_array("c")).collect()] == [
        True, True, False, False, False, False]


TOKEN_CASES = [
    ("Sci-Fi don't a_b 7 42", ["sci", "fi", "don", "a_b", "42"]),
    ("Amélie ÇA straße", ["amélie", "ça", "straße"]),
    ("東京物語 映", ["東京物語"]),
    ("İstanbul ΟΔΟΣ", ["stanbul", "οδος"]),
    ("", []),
]


@pytest.mark.parametrize("text,want", TOKEN_CASES)
def test_tokens(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert list(df.select(tokenize("t")).first()[0]) == want


def test_stop_words_keep_order_and_repeats(spark):
    assert len(ENGLISH_STOP_WORDS) == 318
    df = spark.createDataFrame([(["the", "robot", "of", "robot", "dreams", "a"],)], "t array<string>")
    assert list(df.select(remove_stop_words("t")).first()[0]) == ["robot", "robot", "dreams"]


def test_markers_are_exact(spark):
    cells = list(NA_MARKERS) + [" NA", "na ", "Null", "NONE", "x", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(missing_to_null("c")).collect()]
    assert got == [None] * len(NA_MARKERS) + [" NA", "na ", "Null", "NONE", "x", None]


def test_strip_matches_python(spark):
    # Every character Python's str.strip() removes, plus ones it keeps.
    ws = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
    titles = [ws + "Alpha" + ws, " A B ", "\u200bZero\u200b", "x\n", "   ", ""]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(strip_title("t")).collect()]
    assert got == [t.strip() for t in titles]


def test_display_fields(spark):
    df = spark.createDataFrame([(5, "/a.jpg"), (12, None)], "id long, p string")
    rows = df.select(poster_url("p"), movie_link("id")).collect()
    assert [tuple(r) for r in rows] == [
        ("https://image.tmdb.org/t/p/w500/a.jpg", "https://www.themoviedb.org/movie/5"),
        ("", "https://www.themoviedb.org/movie/12"),
    ]


def test_lower_is_unicode_default(spark):
    df = spark.createDataFrame([("ΟΔΟΣ Σ.",)], "t string")
    assert df.select(F.lower("t")).first()[0] == "ΟΔΟΣ Σ.".lower()


def test_text_after_a_tag_array_makes_the_cell_malformed(spark):
    from simrec.functions import parse_tag_cell, tag_cell_is_empty_array

    cells = {'[{"name":"A"}]': (["a"], False), '[{"name":"A"}] x]': ([], False), "[] x]": ([], False),
             "[]": ([], True), "[ ]": ([], True), '[{"name":"A"}],[{"name":"B"}]': ([], False), '[{"name": NaN}]': ([], False)}
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(
        "c", parse_tag_cell("c").alias("tags"), tag_cell_is_empty_array("c").alias("none")).collect()
    assert {r.c: (r.tags, r.none) for r in rows} == cells
