"""Connected components of an undirected edge list, by iterated min-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.session import workspace
from simrec.sources.tables import fresh_dir, write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """id, group_id (smallest id of its component) for every node of ``edges`` (a, b).

    Each round gives every node the smallest label among itself and its neighbours, then
    jumps each label to its own label (pointer jumping), so long chains collapse quickly.
    Labels are written and read back every round to keep the plan short; the loop stops when a
    round changes nothing."""
    root = fresh_dir(workspace(edges.sparkSession), "components")
    e = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    both = write_and_read(
        e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        f"{root}/edges")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
    step = 0
    while True:
        labels = write_and_read(labels, f"{root}/labels-{step}")
        step += 1
        nearest = (
            both.join(labels.select(F.col("id").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("nearest"))
        )
        moved = labels.join(nearest, "id").select(
            "id", F.col("label").alias("old"), F.least("label", "nearest").alias("label"))
        jumped = moved.join(
            labels.select(F.col("id").alias("label"), F.col("label").alias("further")), "label"
        ).select("id", "old", F.least("label", "further").alias("label"))
        after = write_and_read(jumped, f"{root}/moved-{step}")
        if after.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "group_id")
        labels = after.select("id", "label")
