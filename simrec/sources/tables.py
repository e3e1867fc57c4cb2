"""Parquet tables of the pipeline: the raw inputs and everything a job writes."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from simrec.config import CATALOG_COLUMNS, REQUEST_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_catalog(spark: SparkSession, folder: str, name: str = "movie_catalog") -> DataFrame:
    """A raw catalog table of a folder, projected to the catalog columns."""
    return spark.read.parquet(table_path(folder, name)).select(*CATALOG_COLUMNS)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The ``title_requests`` log of a folder."""
    return spark.read.parquet(table_path(folder, "title_requests")).select(*REQUEST_SCHEMA.names)


def read_soups(spark: SparkSession, folder: str) -> DataFrame:
    """The staged ``movie_soups`` table of a folder."""
    return spark.read.parquet(table_path(folder, "movie_soups")).select(
        "id", "title", "soup", "poster_path", "popularity"
    )


def fresh_dir(parent: str, prefix: str = "run") -> str:
    """A folder name under ``parent`` that no earlier run used: prefix, UTC time, random tag.

    Jobs write every run into such a folder and never delete or overwrite earlier output;
    a rerun's tables replace the earlier ones by being the ones its results and model read."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(parent, f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new path; an existing path is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``write_and_read``, and the number of rows, counted on their way into the table."""
    counted = Observation()
    written = write_and_read(df.observe(counted, F.count(F.lit(1)).alias("n")), path)
    return written, counted.get.get("n", 0)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and continue from the written copy, which cuts the lineage there."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
