"""Handing a built model to the web app, which reads an index file and a matrix matched by position."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import DEPLOYED
from simrec.operators import catalog as cat
from simrec.operators.ordering import running_total
from simrec.plans.model import Model, build_model
from simrec.session import job_dir
from simrec.sources.csv import read_records, write_records
from simrec.sources.tables import fresh_dir, read_catalog, write_and_read, write_table

INDEX_COLUMNS = ("id", "title", "poster_path", "popularity")


class MismatchError(RuntimeError):
    """The written index and matrix do not describe the same items in the same order."""


def export_model(model: Model, path: str) -> DataFrame:
    """Write ``index`` (one CSV file), ``matrix`` and ``vocabulary`` to the new folder ``path``.

    Items come by popularity, so the first record with a title is the one that a request for it resolves
    to.  The index has no row number: record n belongs to row n of the matrix (row_no, term_ids, weights).
    Both are read back and compared.  Returns the rows with index and vector side by side.  The preset's cap
    bounds the index, which is why one task can write it."""
    spark = model.items.sparkSession
    none = F.array()
    vectors = model.weights.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("v"))
    order = running_total(model.items.select("id", "popularity"), cat.popularity_order(), name="row_no").select("id", "row_no")
    rows = write_and_read(
        model.items.select(*INDEX_COLUMNS).join(order, "id").join(vectors, "id", "left").select(
            "row_no", *INDEX_COLUMNS, F.coalesce("v.term_id", none.cast("array<int>")).alias("term_ids"),
            F.coalesce("v.weight", none.cast("array<double>")).alias("weights")), os.path.join(path, "rows"))
    write_records(rows.select("row_no", *INDEX_COLUMNS).coalesce(1).sortWithinPartitions("row_no").drop("row_no"),
                  os.path.join(path, "index"))
    write_table(rows.select("row_no", "id", "term_ids", "weights").repartitionByRange("row_no").sortWithinPartitions("row_no"),
                os.path.join(path, "matrix"))
    write_table(model.vocab.select("term_id", "term", "idf").coalesce(1).sortWithinPartitions("term_id"),
                os.path.join(path, "vocabulary"))
    check_export(spark, path)
    return rows


def check_export(spark: SparkSession, path: str) -> None:
    """Raise ``MismatchError`` unless record n of the index is the item of row n of the matrix, for every n."""
    # One file is read by one task, so these numbers are the records' positions.
    records = read_records(spark, os.path.join(path, "index")).select(
        F.monotonically_increasing_id().alias("row_no"), F.col("id").cast("long").alias("record_id"))
    matrix = spark.read.parquet(os.path.join(path, "matrix")).select("row_no", "id")
    wrong = records.join(matrix, "row_no", "full").where(~F.col("id").eqNullSafe(F.col("record_id"))).count()
    if wrong:
        raise MismatchError(f"{wrong} records of the index in {path} don't match the matrix row at their position")


def export_web_model(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed model as an index file and a vector matrix whose rows match by position."""
    run = fresh_dir(job_dir(spark, "export_web_model", folder))
    model = build_model(spark, read_catalog(spark, folder), DEPLOYED, os.path.join(run, "model"))
    return export_model(model, os.path.join(run, "export"))
