"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from simrec.session import workspace
from simrec.sources.tables import fresh_dir, write_and_read


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and continue from that copy.

    This cuts the lineage, so a lost executor never repeats the work behind the table."""
    return write_and_read(df, fresh_dir(workspace(df.sparkSession), name))
