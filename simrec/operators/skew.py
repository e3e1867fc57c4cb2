"""Joins that split hot keys themselves.

Adaptive execution splits a skewed partition at run time, but it is off in streaming queries, and one
trending title can hold most of a batch.  Here keys with more rows than a partition's fair share are
found first.  There are fewer of them than partitions, so their side of the lookup table can be broadcast
and their rows stay where they are; only the rows of ordinary keys are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str) -> list:
    """Keys with more rows than an even share of the session's shuffle partitions.

    ``rows`` is read for it, so pass a written table."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    share = counts.agg(F.sum("_n") / partitions).first()[0]
    return [] if share is None else [r[0] for r in counts.where(F.col("_n") > max(share, 1)).collect()]


def lookup(rows: DataFrame, table: DataFrame, key: str, hot: list, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table`` (one row per key) on ``key``, no task getting all rows of a hot key.

    ``how`` is inner or left_anti.  Rows without a key match nothing: filter them out first if there are
    many."""
    if not hot:
        return rows.join(table, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    spread = rows.where(is_hot).join(F.broadcast(table.where(F.col(key).isin(hot))), key, how)
    return rows.where(~is_hot).join(table, key, how).unionByName(spread)
