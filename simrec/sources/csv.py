"""Catalog dumps as CSV files with a header.

Reading takes every CSV file of a folder, binds columns by header name (never by position)
and reads every cell as text first, so quoted commas, doubled quotes, line breaks and
surrounding white space all survive.  Missing-value markers become null afterwards, and the
numeric columns are cast with ``try_cast`` so a stray value becomes null instead of failing.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.config import CATALOG_COLUMNS, NA_MARKERS, TEXT_COLUMNS
from simrec.functions import missing_to_null, nan_to_null

# Options shared by the writer and the reader so a written table reads back unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
# Null is an unquoted empty cell and the empty string a quoted "".  The reader maps an
# unquoted empty cell to its nullValue, so it gets a sentinel no text equals; comparing a
# quoted "" with an empty-string nullValue would turn it into null too.
_NULL_SENTINEL = "\u0000<null>\u0000"
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""', "lineSep": "\n"}
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": "", "nullValue": _NULL_SENTINEL}

REQUIRED_COLUMNS = ("id", "title", "overview", "genres", "keywords", "popularity", "poster_path")
STAGED_COLUMNS = (*REQUIRED_COLUMNS, "original_language")


class MissingColumnError(ValueError):
    """A CSV dump lacks a column the pipeline reads."""


def write_catalog_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write catalog rows as CSV with a header to a new folder (an existing one is an error)."""
    write_records(df.repartition(files) if files else df, path)


def write_records(df: DataFrame, path: str) -> None:
    """Write any table as CSV, one file per partition, so that ``read_records`` gives the same cells."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("quoteAll", "false").csv(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The cells of CSV files with one header, as text; an unquoted empty cell is null."""
    cells = spark.read.options(**_READ_OPTIONS).option("inferSchema", "false").csv(path)
    return cells.select([F.when(F.col(f"`{c}`") != _NULL_SENTINEL, F.col(f"`{c}`")).alias(c) for c in cells.columns])


def _file_order_row_ord(df: DataFrame) -> DataFrame:
    """row_ord from file order when a dump has no such column: files in path order, lines
    in order within each file.  The per-file start table has one row per file."""
    tagged = df.withColumn("_pos", F.monotonically_increasing_id())
    starts = tagged.groupBy("_file").agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    offsets = starts.select(
        "_file", "_start",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_base"))
    return (tagged.join(F.broadcast(offsets), "_file")
            .withColumn("row_ord", F.coalesce("_base", F.lit(0)) + F.col("_pos") - F.col("_start"))
            .drop("_file", "_pos", "_start", "_base"))


def _first_lines(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """The files by their first line, from one pass in which the executors read them.

    Only the block at a file's beginning is looked at.  A first line that ends inside quotes doesn't tell
    the whole header, so its files stay apart; an empty file has no line."""
    lines = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        "value", F.monotonically_increasing_id().alias("at"))
    found = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("line")).collect()
    groups: dict[str, list[str]] = {}
    for file, line in sorted((unquote(file), line) for file, line in found):
        groups.setdefault(line if line.count('"') % 2 == 0 else file, []).append(file)
    return groups


def _by_header(spark: SparkSession, path: str, required: tuple[str, ...]) -> DataFrame:
    """Every CSV file under ``path`` with its cells bound by its own header, and its path as _file.

    One read takes its column order from one file, so files are read in groups of equal headers.  An
    empty file has no header and so lacks every column."""
    reader = spark.read.options(**_READ_OPTIONS).option("inferSchema", "false")
    files = sorted(map(unquote, spark.read.option("pathGlobFilter", "*.csv").text(path).inputFiles()))
    alike = _first_lines(spark, files) if len(files) > 1 else {"": files} if files else {}
    known = {file for group in alike.values() for file in group}
    if files and len(known) < len(files):
        raise MissingColumnError(f"{len(files) - len(known)} of {len(files)} CSV files under {path} are empty")
    groups: dict[tuple[str, ...], list[str]] = {}
    for group in alike.values():
        groups.setdefault(tuple(reader.csv(group[0]).columns), []).extend(group)
    for header, files in groups.items():
        missing = [c for c in required if c not in header]
        if missing:
            raise MissingColumnError(f"CSV dump {files[0]} lacks columns: {', '.join(missing)}")
    numbered = all("row_ord" in header for header in groups)
    tables = []
    for header, files in groups.items():
        names = [c for c in CATALOG_COLUMNS if c in header and (numbered or c != "row_ord")]
        tables.append(reader.csv(files).select(*names, F.col("_metadata.file_path").alias("_file")))
    if not tables:
        raise FileNotFoundError(f"no CSV file under {path}")
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def read_catalog_csv(spark: SparkSession, path: str, apply_markers: bool = True,
                     markers=NA_MARKERS, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Read every CSV file under ``path`` into the catalog columns.

    Raises ``MissingColumnError`` when a file lacks a ``required`` column; the staged preset's
    scripts also require ``original_language`` (``STAGED_COLUMNS``).  ``row_ord`` is optional:
    unless every file has it, it is derived from file order."""
    raw = _by_header(spark, path, required)
    if "row_ord" not in raw.columns:
        raw = _file_order_row_ord(raw)
    if "original_language" not in raw.columns:
        raw = raw.withColumn("original_language", F.lit(None).cast("string"))
    cols = []
    for name in CATALOG_COLUMNS:
        c = F.col(name)
        if name in TEXT_COLUMNS:
            cols.append((missing_to_null(c, markers) if apply_markers else c).alias(name))
        elif name == "popularity":
            text = missing_to_null(c, markers) if apply_markers else c
            cols.append(nan_to_null(text.try_cast("double")).alias(name))
        else:
            cols.append(c.try_cast("long").alias(name))
    return raw.select(*cols)
