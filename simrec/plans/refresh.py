"""Bringing a stored neighbour table up to date with a newer catalog, without a new build.

The vocabulary and its weights stay as they were fitted.  Only movies whose text is new or changed get new
vectors, and only they are scored against everything.  The stored table keeps more neighbours per movie
than are shown.  While enough of them are still there, a movie's list is right without scoring it
again: what is not on it was further away than everything that is."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import DEPLOYED
from simrec.operators import catalog as cat
from simrec.operators import similarity as sim
from simrec.operators import soup as sp
from simrec.operators import tfidf
from simrec.plans.model import Model, build_model, deployed_corpus, items_of
from simrec.session import job_dir
from simrec.sources.tables import fresh_dir, read_catalog, write_and_count, write_and_read, write_table

#: Neighbours stored per movie, as a multiple of those shown.
RESERVE = 3


def refresh(stored: Model, neighbours: DataFrame, rows: DataFrame, path: str) -> tuple[Model, DataFrame]:
    """The stored model's items, vectors and neighbour lists for the catalog ``rows`` of now.

    ``neighbours`` holds the stored lists (query_id, rank, id, score), with more ranks than are shown, and
    ``rows`` the cleaned movies to index.  Everything is written to the new folder ``path``, which can be
    loaded as a model.  The lists returned have at least the ranks shown, and can be refreshed again."""
    shown = stored.preset.top_n
    n_stored = stored.items.count()
    depth = neighbours.agg(F.max("rank")).first()[0] or 0
    digest = lambda table, name: sp.with_soup(table, stored.preset.soup_order).select("id", F.sha2("soup", 256).alias(name))
    old = digest(stored.items.sparkSession.read.parquet(os.path.join(stored.path, "corpus")), "old")
    rows = write_and_read(rows, os.path.join(path, "corpus"))
    state = write_and_read(digest(rows, "new").join(old, "id", "left").select(
        "id", F.coalesce(F.col("new") == F.col("old"), F.lit(False)).alias("same")), os.path.join(path, "compared"))
    same, changed = state.where("same").select("id"), state.where("NOT same").select("id")

    soups = sp.with_soup(rows.join(changed, "id", "left_semi"), stored.preset.soup_order).select("id", "soup")
    new_weights, n_new = write_and_count(tfidf.weights(tfidf.term_counts(soups), stored.vocab), os.path.join(path, "new_weights"))
    weights, n_weights = write_and_count(
        stored.weights.join(same, "id", "left_semi").unionByName(new_weights), os.path.join(path, "weights"))
    items, n_items = write_and_count(items_of(rows), os.path.join(path, "items"))
    write_table(stored.vocab, os.path.join(path, "vocab"))
    write_table(stored.params.withColumns({"n_items": F.lit(n_items).cast("long"), "n_weights": F.lit(n_weights).cast("long")}),
                os.path.join(path, "params"))

    left = write_and_read(neighbours.join(same, "id", "left_semi").join(
        same.withColumnRenamed("id", "query_id"), "query_id", "left_semi"), os.path.join(path, "still_there"))
    # A list of all other stored movies is never too short.
    whole = depth >= n_stored - 1
    steady = write_and_read(
        same.withColumnRenamed("id", "query_id") if whole else
        left.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= shown).select("query_id"), os.path.join(path, "steady"))
    others, n_others = write_and_count(
        items.select(F.col("id").alias("query_id")).join(steady, "query_id", "left_anti"), os.path.join(path, "to_score"))

    lists = left.join(steady, "query_id", "left_semi").select("query_id", "id", "score")
    if n_new:
        vectors = weights.join(steady.withColumnRenamed("query_id", "id"), "id", "left_semi")
        lists = lists.unionByName(sim.block_pair_scores(new_weights, "topk", k=max(depth, shown), outside=vectors))
    ranked = sim.rank_candidates(lists, steady, items.select("id"), max(depth, shown))
    if not whole:
        # Behind the last stored neighbour, unchanged movies that were never listed may be missing.
        place = F.struct((0 - F.col("score")).alias("score"), "id")
        last = left.groupBy("query_id").agg(F.max(place).alias("last"))
        ranked = ranked.join(last, "query_id").where(place <= F.col("last")).drop("last")
    if n_others:
        ranked = ranked.unionByName(sim.nearest_neighbours(weights, items.select("id"), max(depth, shown), others))
    return Model.load(rows.sparkSession, path), write_and_read(ranked, os.path.join(path, "neighbours"))


def refresh_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbour table stored for the earlier catalog, brought up to date with the current one.

    Returns query_id, rank, id, score and added: whether the movie is new in that list."""
    run = fresh_dir(job_dir(spark, "refresh_neighbours", folder))
    path = os.path.join(run, "stored")
    build_model(spark, read_catalog(spark, folder, "earlier_catalog"), DEPLOYED, path)
    stored = Model.load(spark, path)
    before = write_and_read(sim.nearest_neighbours(stored.weights, stored.item_ids, RESERVE * DEPLOYED.top_n),
                            os.path.join(path, "neighbours"))
    cleaned = write_and_read(cat.clean_catalog(read_catalog(spark, folder)), os.path.join(run, "cleaned"))
    _, lists = refresh(stored, before, deployed_corpus(cleaned, DEPLOYED), os.path.join(run, "refreshed"))
    known = before.where(F.col("rank") <= DEPLOYED.top_n).select("query_id", "id", F.lit(False).alias("new"))
    return lists.where(F.col("rank") <= DEPLOYED.top_n).join(known, ["query_id", "id"], "left").select(
        "query_id", "rank", "id", "score", F.coalesce("new", F.lit(True)).alias("added"))
