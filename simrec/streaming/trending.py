"""The most requested movies of every 24 hours, kept up to date from the request log read as a stream.

Windows begin at every full hour (UTC).  A micro-batch adds its new requests to a table of hourly counts per
movie and then ranks only those windows again that they fall into, however late they arrived.  Both tables
are written as attempts of a batch, and readers keep one committed attempt per batch, so a stop or a
repeated batch neither loses nor doubles a count; a window's list is the one of the last batch that
ranked it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.config import DEPLOYED, Preset
from simrec.operators import catalog as cat
from simrec.operators import requests as rq
from simrec.operators import skew
from simrec.plans.model import deployed_corpus, items_of
from simrec.session import job_dir
from simrec.sources.tables import fresh_dir, read_catalog, write_and_read
from simrec.streaming.server import (
    BATCH_COLUMN, StreamPaths, committed_rows, new_requests, run_log, start_stream, write_attempt,
)

HOURS = 24
COUNTS, LISTS = "counts", "lists"


def _window_counts(hourly: DataFrame, windows: DataFrame) -> DataFrame:
    """start (hour of the window), id, n_requests over the hours of the given windows."""
    return (hourly.select("id", "n", F.explode(F.sequence(F.col("hour") - (HOURS - 1), F.col("hour"))).alias("start"))
            .join(F.broadcast(windows), "start", "left_semi")
            .groupBy("start", "id").agg(F.sum("n").alias("n_requests")))


def count_micro_batch(titles: DataFrame, paths: StreamPaths, preset: Preset, top_n: int):
    """The ``foreachBatch`` function: ``titles`` has title (as looked up), id and name of the movie."""

    def run(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        asked = write_and_read(new_requests(updates).where("title != ''").select(
            rq.lookup_key(preset).alias("_key"), F.floor(F.unix_seconds("requested_at") / 3600).alias("hour")), fresh_dir(paths.requests, f"batch-{batch_id}"))
        known = titles.select(F.col("title").alias("_key"), "id")
        found = skew.lookup(asked, known, "_key", skew.hot_keys(asked, "_key"))
        hourly = write_and_read(found.groupBy("hour", "id").agg(F.count("*").alias("n")),
                                fresh_dir(paths.requests, f"counts-{batch_id}"))
        # At most 24 windows for every hour that the batch has requests of.
        hours = [r["hour"] for r in hourly.select("hour").distinct().collect()]
        starts = sorted({h - back for h in hours for back in range(HOURS)})
        windows = spark.createDataFrame([(s,) for s in starts], "start long")
        counts = hourly
        if starts:
            earlier = committed_rows(spark, paths, COUNTS)
            if earlier is not None:
                counts = counts.unionByName(
                    earlier.where(F.col(BATCH_COLUMN) < batch_id).where(F.col("hour").between(starts[0], starts[-1] + HOURS - 1))
                    .select("hour", "id", "n"))
        order = Window.partitionBy("start").orderBy(F.desc("n_requests"), "id")
        ranked = _window_counts(counts, windows).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
        named = ranked.join(titles.select("id", "name").dropDuplicates(["id"]), "id").select(
            "start", "rank", "id", F.col("name").alias("title"), "n_requests")
        write_attempt(spark, paths, batch_id, {COUNTS: hourly, LISTS: named})

    return run


def read_trending(spark: SparkSession, out_dir: str) -> DataFrame:
    """window_start, rank, id, title, n_requests: each window's list as last ranked."""
    lists = committed_rows(spark, StreamPaths(out_dir), LISTS)
    latest = F.max(BATCH_COLUMN).over(Window.partitionBy("start"))
    return lists.withColumn("_latest", latest).where(F.col(BATCH_COLUMN) == F.col("_latest")).select(
        F.timestamp_seconds(F.col("start") * 3600).alias("window_start"), "rank", "id", "title", "n_requests")


def serve_trending(spark: SparkSession, titles: DataFrame, source: str, out_dir: str, preset: Preset = DEPLOYED,
                   top_n: int = DEPLOYED.top_n, **options):
    """Start counting the requests that arrive in ``source``; ``options`` are those of ``start_stream``."""
    paths = StreamPaths(out_dir)
    return start_stream(spark, count_micro_batch(titles, paths, preset, top_n), source, paths, **options)


def trending_movies(spark: SparkSession, folder: str, preset: Preset = DEPLOYED) -> DataFrame:
    """The ten most requested movies of every 24 hours, after the folder's request log is read as a stream."""
    run = fresh_dir(job_dir(spark, "trending_movies", folder))
    cleaned = write_and_read(cat.clean_catalog(read_catalog(spark, folder)), os.path.join(run, "cleaned"))
    items = write_and_read(items_of(deployed_corpus(cleaned, preset)), os.path.join(run, "items"))
    titles = write_and_read(rq.title_index(items, preset).withColumn("name", F.col("title")), os.path.join(run, "titles"))
    server = os.path.join(run, "server")
    run_log(spark, folder, lambda source, **options: serve_trending(spark, titles, source, server, preset, **options))
    return read_trending(spark, server)
