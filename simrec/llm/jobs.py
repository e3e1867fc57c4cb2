"""Jobs over a folder of corpus tables, one function each, taking (spark, folder).

Those that tokenize read their tokenizer from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from simrec.llm.byte_pairs import encode_and_decode
from simrec.llm.fill_middle import fill_in_middle_report
from simrec.llm.fingerprints import fingerprint_stability
from simrec.llm.lexical_search import best_documents
from simrec.llm.line_dedup import remove_repeated_lines
from simrec.llm.neighbours import nearest_by_product
from simrec.llm.ngram_join import near_duplicate_documents
from simrec.llm.packing import pack_documents
from simrec.llm.page_text import main_text
from simrec.llm.quality import quality_report
from simrec.llm.secrets import find_secrets
from simrec.llm.substring_dedup import without_repeated_passages
from simrec.llm.token_files import token_file_round_trip
from simrec.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without its template."""
    return main_text(spark.read.parquet(table_path(folder, "pages")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, from an exact join on word shingles."""
    return near_duplicate_documents(_documents(spark, folder))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    return without_repeated_passages(_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and linked credentials in every document, with their positions."""
    return find_secrets(_documents(spark, folder)).drop("text_key", "found")


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    return encode_and_decode(_documents(spark, folder), os.environ["TOKENIZER_DIR"])


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    return nearest_by_product(spark.read.parquet(table_path(folder, "embeddings")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 ids."""
    return pack_documents(_documents(spark, folder), os.environ["TOKENIZER_DIR"])


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids as compact files and reports what reading them gives."""
    return token_file_round_trip(_documents(spark, folder), os.environ["TOKENIZER_DIR"])


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line nearly equals."""
    return remove_repeated_lines(_documents(spark, folder)).select("doc_id", "text", "n_removed")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    return quality_report(_documents(spark, folder))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most, by a lexical search."""
    return best_documents(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Form and digests of every document's fill-in-the-middle text and of the text restored from it."""
    return fill_in_middle_report(_documents(spark, folder))


def fingerprints_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, before and after a quarter of its text is replaced."""
    return fingerprint_stability(_documents(spark, folder))
