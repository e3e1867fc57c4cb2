"""Offline measures that help to choose a build's parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import DEPLOYED
from simrec.operators import catalog as cat
from simrec.operators import similarity as sim
from simrec.operators import soup as sp
from simrec.operators import tfidf
from simrec.plans.model import deployed_corpus
from simrec.session import checkpoint_dir, job_dir
from simrec.sources.tables import fresh_dir, read_catalog, write_and_count, write_and_read

CAPS = (3_000, 10_000, 30_000, 50_000)


def _chance(tags: DataFrame, n_items: int) -> DataFrame:
    """id, chance: for each item with genres, the share of all other items with one in common.

    Items with the same genres are counted together, so pairs are formed of distinct genre lists only.
    Two lists meet at each genre that they share and count at the first, so no pair has to be remembered."""
    lists = tags.where(F.size("genres") > 0).groupBy("genres").agg(F.count("*").alias("n"))
    one = lists.select("genres", F.explode("genres").alias("genre"))
    other = lists.select(F.col("genres").alias("others"), "n", F.explode("genres").alias("genre"))
    first_shared = F.array_min(F.array_intersect("genres", "others"))
    alike = one.join(other, "genre").where(F.col("genre") == first_shared).groupBy("genres").agg(F.sum("n").alias("n"))
    return tags.join(alike, "genres").select("id", ((F.col("n") - 1) / max(n_items - 1, 1)).alias("chance"))


def evaluate_vocabulary_caps(spark: SparkSession, folder: str, caps: tuple[int, ...] = CAPS) -> DataFrame:
    """How well recommendations find movies of the same genre under several vocabulary caps.

    The vectors leave the genres out, so that they can serve as the truth.  Returns max_features, n_terms,
    n_seeds, precision (mean share of a seed's ten nearest movies that have a genre in common with it) and
    chance (the same for all other movies).  Caps that keep the same terms are measured once."""
    run = fresh_dir(job_dir(spark, "evaluate_vocabulary_caps", folder))
    checkpoint_dir(spark)
    cleaned = write_and_read(cat.clean_catalog(read_catalog(spark, folder)), os.path.join(run, "cleaned"))
    corpus = write_and_read(deployed_corpus(cleaned, DEPLOYED), os.path.join(run, "corpus"))
    tags, n_items = write_and_count(
        sp.parse_tags(corpus).select("id", F.array_sort(F.array_distinct("genre_tags")).alias("genres")), os.path.join(run, "tags"))
    tf = tfidf.term_counts(sp.with_soup(corpus, ("overview", "keywords")).select("id", "soup")).checkpoint()
    stats, all_terms = write_and_count(tfidf.term_stats(tf), os.path.join(run, "terms"))
    if not all_terms:
        raise tfidf.EmptyVocabularyError("empty vocabulary: no term survives stop-word removal")
    chance = write_and_read(_chance(tags, n_items), os.path.join(run, "chance"))
    measured = {}
    for n_terms in sorted({min(cap, all_terms) for cap in caps}):
        vocab = write_and_read(tfidf.vocabulary(stats, n_terms, n_items), os.path.join(run, f"vocab_{n_terms}"))
        weights = write_and_read(tfidf.weights(tf, vocab), os.path.join(run, f"weights_{n_terms}"))
        seeds = write_and_read(chance.join(weights, "id", "left_semi"), os.path.join(run, f"seeds_{n_terms}"))
        found = sim.nearest_neighbours(weights, tags.select("id"), DEPLOYED.top_n, seeds.select(F.col("id").alias("query_id")))
        hits = (found.join(tags.select(F.col("id").alias("query_id"), F.col("genres").alias("wanted")), "query_id").join(tags, "id")
                .groupBy("query_id").agg(F.avg(F.arrays_overlap("wanted", "genres").cast("int")).alias("share")))
        row = seeds.join(hits, seeds["id"] == hits["query_id"], "left").agg(
            F.count("*"), F.avg(F.coalesce("share", F.lit(0.0))), F.avg("chance")).first()
        measured[n_terms] = (n_terms, *row)
    return spark.createDataFrame([(cap, *measured[min(cap, all_terms)]) for cap in caps],
                                 "max_features int, n_terms long, n_seeds long, precision double, chance double")
