"""Catalog cleaning: missing-value markers, incomplete rows, repeated ids and the popularity cap.

A raw catalog has the columns of ``simrec.config.CATALOG_SCHEMA``; ``row_ord`` is the line's
position in the original dump and decides which of several lines with one id is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.config import CATALOG_COLUMNS, NA_MARKERS, TEXT_COLUMNS
from simrec.functions import missing_to_null, nan_to_null
from simrec.operators.ordering import running_total
from simrec.session import workspace
from simrec.sources.tables import fresh_dir, write_and_read


def apply_na_markers(raw: DataFrame, markers=NA_MARKERS) -> DataFrame:
    """Text cells equal to a missing-value marker become null and NaN popularity becomes null.

    Nothing is trimmed or re-cased: ``' NA'`` or ``'Null'`` stay text."""
    cols = []
    for name in CATALOG_COLUMNS:
        if name in TEXT_COLUMNS:
            cols.append(missing_to_null(name, markers).alias(name))
        elif name == "popularity":
            cols.append(nan_to_null("popularity").alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows that have both a title and an overview, markers already nulled; ids untouched."""
    return apply_na_markers(raw).where(F.col("title").isNotNull() & F.col("overview").isNotNull())


def _first_row_per_id(complete: DataFrame) -> DataFrame:
    """(id, row_ord) of the earliest complete row of each non-null id.

    A min over a long is a hash aggregate with map-side combine, so an id that holds a large
    share of the rows is reduced before the shuffle and never lands whole in one task."""
    return complete.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("row_ord").alias("row_ord"))


def _later_rows(complete: DataFrame) -> DataFrame:
    """row_ord of every complete row whose id an earlier one has.  Reads only narrow columns."""
    ids = complete.where(F.col("id").isNotNull()).select("id", "row_ord")
    repeated = ids.groupBy("id").agg(F.min("row_ord").alias("first"), F.count("*").alias("n")).where("n > 1")
    return ids.join(repeated, "id").where("row_ord > first").select("row_ord")


def clean_catalog(raw: DataFrame) -> DataFrame:
    """One row per movie id: the earliest line that has a title and an overview.

    Lines without a title or overview are dropped first, so they never count as the first
    line of their id; lines with a null id are dropped too.  Values stay verbatim apart from
    the missing-value markers.

    The few rows to drop are found and written when this is called.  The planner then knows their
    size and broadcasts them if it can, so the texts of the kept rows are not shuffled."""
    complete = drop_incomplete(raw)
    drop = write_and_read(_later_rows(complete), fresh_dir(workspace(raw.sparkSession), "later-rows"))
    return complete.where(F.col("id").isNotNull()).join(drop, "row_ord", "left_anti").select(*CATALOG_COLUMNS)


def catalog_rejects(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning drops, once, with the first reason that applies:
    missing_title, missing_overview, missing_id, then repeated_id."""
    marked = apply_na_markers(raw)
    complete = marked.where(F.col("title").isNotNull() & F.col("overview").isNotNull())
    keep = _first_row_per_id(complete).select("row_ord", F.lit(True).alias("_kept"))
    reason = (
        F.when(F.col("title").isNull(), "missing_title")
        .when(F.col("overview").isNull(), "missing_overview")
        .when(F.col("id").isNull(), "missing_id")
        .when(F.col("_kept").isNull(), "repeated_id")
    )
    return (
        marked.join(keep, "row_ord", "left")
        .select("row_ord", "id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more raw lines: line count, distinct line contents (row_ord ignored,
    nulls equal) and the row_ord cleaning keeps, or null when no line of the id is kept.

    Only the lines of repeated ids are compared by content: a cheap count per id finds them
    first, so the full rows of the rest of the catalog are never shuffled."""
    with_id = raw.where(F.col("id").isNotNull())
    repeated = with_id.groupBy("id").agg(F.count("*").alias("n_rows")).where(F.col("n_rows") >= 2)
    content = [c for c in CATALOG_COLUMNS if c != "row_ord"]
    variants = (
        with_id.join(repeated.select("id"), "id", "left_semi")
        .groupBy(*content).agg(F.count("*").alias("_n"))
        .groupBy("id").agg(F.count("*").alias("n_variants"))
    )
    kept = _first_row_per_id(drop_incomplete(raw)).withColumnRenamed("row_ord", "kept_row_ord")
    return (
        repeated.join(variants, "id").join(kept, "id", "left")
        .select("id", F.col("n_rows").cast("long"), F.col("n_variants").cast("long"), "kept_row_ord")
    )


def popularity_order():
    """Most popular first, missing popularity last, ties by the smaller id."""
    return [F.col("popularity").desc_nulls_last(), F.col("id").asc()]


def top_popular(cleaned: DataFrame, n: int | None) -> DataFrame:
    """The n most popular cleaned movies (all when n is None) with a popularity_rank from 1.

    Only the narrow (id, popularity) rows are ranked, by a range-partitioned sort, so no task
    merges the best rows of all others.  The rank is computed when this is called: pass a written
    table, as a catalog still to be cleaned would be cleaned for it."""
    narrow = cleaned.select("id", nan_to_null("popularity").alias("popularity"))
    ranked = running_total(narrow, popularity_order(), name="position")
    if n is not None:
        ranked = ranked.where(F.col("position") < n)
    return ranked.select((F.col("position") + 1).cast("int").alias("popularity_rank"), "id", "popularity")


def cap_by_popularity(cleaned: DataFrame, n: int | None) -> DataFrame:
    """The cleaned rows of the n most popular movies (all rows when n is None)."""
    if n is None:
        return cleaned
    return cleaned.join(top_popular(cleaned, n).select("id"), "id", "left_semi").select(
        *cleaned.columns
    )
