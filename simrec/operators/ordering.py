"""Positions and running totals over a whole table in a given order, without one task seeing it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.session import checkpoint_dir


def running_total(df: DataFrame, order: list[Column | str], weight: Column | str | int = 1,
                  name: str = "before") -> DataFrame:
    """``df`` with ``name``: the sum of ``weight`` over all rows that come before a row in ``order``.

    The rows are range-partitioned by ``order`` and sorted; each partition's sum, one row per
    partition, gives the offset of the next.  The sorted rows are checkpointed, as the range bounds
    are sampled and another evaluation could cut elsewhere.  Keep ``df`` narrow."""
    checkpoint_dir(df.sparkSession)
    value = F.lit(weight) if isinstance(weight, int) else weight
    ranged = (
        df.withColumn("_weight", F.coalesce(value, F.lit(0)).cast("long") if isinstance(value, Column)
                      else F.coalesce(F.col(value), F.lit(0)).cast("long"))
        .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", 33))
    )
    totals = ranged.groupBy("_part").agg(F.sum("_weight").alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_within"))
        .drop("_part", "_row", "_weight", "_within", "_offset")
    )
