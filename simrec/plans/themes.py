"""Shelves of movies with similar texts, for browsing without a title."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import DEPLOYED
from simrec.operators.shelves import item_vectors, shelve
from simrec.plans.model import build_model
from simrec.session import job_dir
from simrec.sources.tables import fresh_dir, read_catalog, write_and_read, write_table

SHELVES = 50
LABEL_TERMS = 5


def theme_shelves(spark: SparkSession, folder: str, shelves: int = SHELVES) -> DataFrame:
    """The shelf of every indexed movie with a non-empty vector, and how well it fits there.

    Also writes the table ``shelves`` (shelf, n_items, label: the centre's heaviest terms) beside the result."""
    run = fresh_dir(job_dir(spark, "theme_shelves", folder))
    model = build_model(spark, read_catalog(spark, folder), DEPLOYED, os.path.join(run, "model"))
    vectors = write_and_read(item_vectors(model.weights), os.path.join(run, "vectors"))
    n_terms = model.vocab.agg(F.max("term_id")).first()[0] + 1
    placed, centres = shelve(vectors, n_terms, shelves)
    placed = write_and_read(placed, os.path.join(run, "placed"))
    heaviest = [(shelf, int(term), float(centre[term])) for shelf, centre in enumerate(centres.T)
                for term in np.argsort(-centre, kind="stable")[:LABEL_TERMS] if centre[term] > 0]
    terms = spark.createDataFrame(heaviest, "shelf int, term_id int, weight double").join(model.vocab.select("term_id", "term"), "term_id")
    labels = terms.groupBy("shelf").agg(F.array_sort(F.collect_list(F.struct(-F.col("weight"), "term"))).alias("t"))
    write_table(placed.groupBy("shelf").agg(F.count("*").alias("n_items")).join(labels, "shelf").select(
        "shelf", "n_items", F.col("t.term").alias("label")), os.path.join(run, "shelves"))
    return placed
