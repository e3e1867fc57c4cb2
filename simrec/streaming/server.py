"""Continuous request serving with Structured Streaming.

The request log is read as a file stream and grouped by request_id in a stateful streaming
aggregation (update mode).  Per request the state keeps its first delivery -- the smallest
``(received_at, title, requested_at)`` -- and the timestamps of the first and the latest
micro-batch that saw it.  A row of the update output is a *new* request exactly when both
timestamps are the current batch's: later deliveries of an answered request update the
state but are not answered again, however late they arrive, so no watermark is needed.

``foreachBatch`` looks the new requests up among answers that were stored before the stream
started (nothing is scored in a batch) and writes results and errors under ``batch_id=<n>/attempt=<tag>``.  A micro-batch
replayed after a failure reuses its recorded timestamp, so every attempt of a batch holds the
same rows; readers keep one committed attempt per batch.  Nothing is ever deleted, and with
the checkpoint every request is answered exactly once across stops and restarts.

The state holds one small row per request id; on a cluster, use the RocksDB state store
provider so it lives on local disk rather than in executor memory.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import DEPLOYED, REQUEST_SCHEMA, Preset
from simrec.operators import catalog as cat
from simrec.operators import requests as rq
from simrec.plans import serve
from simrec.plans.model import build_model, deployed_corpus, items_of
from simrec.session import job_dir
from simrec.sources.tables import fresh_dir, read_catalog, table_path, write_and_read

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
RESULTS, ERRORS = "results", "errors"


@dataclass(frozen=True)
class StreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def requests(self) -> str:
        return os.path.join(self.root, "requests")

    @property
    def committed(self) -> str:
        return os.path.join(self.root, "committed")


def first_deliveries(log: DataFrame) -> DataFrame:
    """Streaming aggregate: per request_id its first delivery and the first and latest
    micro-batch timestamps that saw it."""
    stamped = log.withColumn("_batch_at", F.current_timestamp())
    return stamped.groupBy("request_id").agg(
        F.min(F.struct("received_at", "title", "requested_at")).alias("first"),
        F.min("_batch_at").alias("first_batch_at"),
        F.max("_batch_at").alias("last_batch_at"),
    )


def new_requests(updates: DataFrame) -> DataFrame:
    """request_id, title, requested_at of the requests first seen in this micro-batch."""
    return updates.where(F.col("first_batch_at") == F.col("last_batch_at")).select(
        "request_id", "first.title", "first.requested_at")


def write_attempt(spark: SparkSession, paths: StreamPaths, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Write the tables of a batch, then the record that makes this attempt count."""
    attempt = "a" + uuid.uuid4().hex  # a letter first: never read back as a number
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(
            os.path.join(paths.root, name, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={attempt}"))
    _commit(spark, paths, [(batch_id, attempt)])


def _commit(spark: SparkSession, paths: StreamPaths, records: list[tuple[int, str]]) -> None:
    done = spark.createDataFrame(records, f"{BATCH_COLUMN} long, {ATTEMPT_COLUMN} string")
    done.coalesce(1).write.mode("append").parquet(paths.committed)


def _write_batch(ans: serve.Answers, paths: StreamPaths, batch_id: int) -> None:
    tables = {RESULTS: ans.results, ERRORS: ans.errors}
    write_attempt(ans.errors.sparkSession, paths, batch_id, {name: df for name, df in tables.items() if df is not None})


def committed_rows(spark: SparkSession, paths: StreamPaths, table: str) -> DataFrame | None:
    """Rows of one committed attempt of each batch, with the batch; None before the first commit.

    A stopped or repeated batch leaves attempts without a record, which may be incomplete.  There is
    one record per batch, so they are broadcast."""
    records = spark.read.parquet(paths.committed)
    if records.isEmpty():
        return None
    commits = records.groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return spark.read.parquet(os.path.join(paths.root, table)).join(
        F.broadcast(commits), [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(ATTEMPT_COLUMN)


def answer_micro_batch(stored: serve.StoredAnswers, paths: StreamPaths):
    """The ``foreachBatch`` function serving the requests first seen in one micro-batch."""

    def run(updates: DataFrame, batch_id: int) -> None:
        fresh = new_requests(updates).drop("requested_at")
        # Written once: the state is updated once, and the planner knows the size of the batch.
        asked = write_and_read(fresh, fresh_dir(paths.requests, f"batch-{batch_id}"))
        _write_batch(serve.look_up(stored, asked), paths, batch_id)

    return run


def serve_stream(spark: SparkSession, stored: serve.StoredAnswers, source: str, out_dir: str, **options):
    """Start answering the requests that arrive in ``source`` from what ``serve.store_answers`` wrote.

    ``options`` are those of ``start_stream``.  Returns the streaming query."""
    paths = StreamPaths(out_dir)
    return start_stream(spark, answer_micro_batch(stored, paths), source, paths, **options)


def start_stream(spark: SparkSession, run_batch, source: str, paths: StreamPaths,
                 file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                 available_now: bool = True, state_partitions: int | None = None):
    """Give the requests of each micro-batch to ``run_batch``, from the Parquet files in the folder
    ``source`` whose names match ``file_glob``.

    With ``available_now`` the query processes what is there and stops; otherwise it keeps
    polling for new files.  ``state_partitions`` sets how many partitions the per-request
    state is split into (default: the session's shuffle partitions); the stream takes it at
    its first start and keeps it in its checkpoint.  Returns the streaming query."""
    _commit(spark, paths, [])  # so that the table of records exists before the first batch
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = first_deliveries(reader.parquet(source))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if not state_partitions:
        return writer.start()
    # A streaming query copies the session's settings when it starts, so the setting is
    # changed only around start() and the caller's session keeps its own value.
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def read_outputs(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(results, errors) written by a server so far, without the batch column."""
    paths = StreamPaths(out_dir)
    return tuple(committed_rows(spark, paths, table).drop(BATCH_COLUMN) for table in (RESULTS, ERRORS))


def run_log(spark: SparkSession, folder: str, start) -> None:
    """Stream a folder's whole request log through the query that ``start(source, **options)`` starts."""
    # More state partitions than cores only adds per-batch overhead.
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     spark.sparkContext.defaultParallelism)
    # The log is one file or a folder of part files.
    log = table_path(folder, "title_requests")
    parts = os.path.basename(os.path.dirname(spark.read.parquet(log).inputFiles()[0])) == os.path.basename(log)
    query = start(log if parts else folder, file_glob="*.parquet" if parts else os.path.basename(log),
                  state_partitions=partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _serve_log(spark: SparkSession, folder: str, root: str, stored: serve.StoredAnswers, table: str) -> DataFrame:
    server = fresh_dir(root, "server")
    run_log(spark, folder, lambda source, **options: serve_stream(spark, stored, source, server, **options))
    return committed_rows(spark, StreamPaths(server), table).drop(BATCH_COLUMN)


def stream_recommend(spark: SparkSession, folder: str, preset: Preset = DEPLOYED) -> DataFrame:
    """Serve the folder's request log as a stream; returns every result written so far."""
    root = job_dir(spark, "stream_recommend", folder)
    path = fresh_dir(os.path.join(root, "models"), f"model_{preset.name}")
    model = build_model(spark, read_catalog(spark, folder), preset, path)
    return _serve_log(spark, folder, root, serve.store_answers(model, path), RESULTS)


def stream_request_errors(spark: SparkSession, folder: str, preset: Preset = DEPLOYED) -> DataFrame:
    """Serve the folder's request log as a stream; returns every rejected request so far.

    Only the titles that resolve are needed for it, so no model is built."""
    root = job_dir(spark, "stream_request_errors", folder)
    cleaned = write_and_read(cat.clean_catalog(read_catalog(spark, folder)), os.path.join(fresh_dir(root), "cleaned"))
    index = rq.title_index(items_of(deployed_corpus(cleaned, preset)), preset).select("title")
    titles = write_and_read(index, os.path.join(fresh_dir(root), "titles"))
    return _serve_log(spark, folder, root, serve.StoredAnswers(preset, titles), ERRORS)
