"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.line_dedup import remove_repeated_lines
from simrec.llm.ngram_join import near_duplicate_documents
from simrec.llm.packing import pack_documents
from simrec.llm.quality import good_documents
from simrec.llm.secrets import mask_secrets
from simrec.llm.storage import saved
from simrec.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, too repetitive or outside their language's perplexity."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that an earlier line nearly equals."""
    return remove_repeated_lines(docs).select(*docs.columns)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every near-duplicate class, and those without a doc_id."""
    later = near_duplicate_documents(docs).groupBy("doc_id").agg(
        F.every(F.col("doc_id") != F.col("component_id")).alias("later")).where("later").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks passwords, keys and linked credentials."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences; the tokenizer is in the TOKENIZER_DIR folder."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_per_class),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before it wrote."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
