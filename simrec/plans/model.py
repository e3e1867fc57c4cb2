"""Model build and load.

A model is a folder of Parquet tables:

* ``items``   id, title, poster_path, popularity, row_ord -- one row per indexed movie;
* ``vocab``   term, term_id, cf, df, idf;
* ``weights`` id, term, term_id, weight -- one row per non-zero vector entry;
* ``params``  one row describing how the model was built.

Each table is written and read back before the next step uses it, which cuts the lineage and
gives the planner real file sizes for its join choices.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import ENGLISH_STOP_WORDS, PRESETS, Preset
from simrec.operators import catalog as cat
from simrec.operators import soup as sp
from simrec.operators import tfidf
from simrec.session import checkpoint_dir
from simrec.sources.tables import write_and_count, write_and_read, write_table

ITEM_COLUMNS = ("id", "title", "poster_path", "popularity", "row_ord")


@dataclass
class Model:
    path: str
    preset: Preset
    items: DataFrame
    vocab: DataFrame
    weights: DataFrame
    params: DataFrame

    @property
    def item_ids(self) -> DataFrame:
        return self.items.select("id")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        params = spark.read.parquet(os.path.join(path, "params"))
        preset_name = params.select("preset").first()[0]
        return cls(
            path=path,
            preset=PRESETS[preset_name],
            items=spark.read.parquet(os.path.join(path, "items")),
            vocab=spark.read.parquet(os.path.join(path, "vocab")),
            weights=spark.read.parquet(os.path.join(path, "weights")),
            params=params,
        )


def deployed_corpus(cleaned: DataFrame, preset: Preset) -> DataFrame:
    """The cleaned rows a preset indexes: the ``row_cap`` most popular, or all of them."""
    return cat.cap_by_popularity(cleaned, preset.row_cap)


def items_of(rows: DataFrame) -> DataFrame:
    """Item index rows from cleaned catalog rows."""
    return rows.select(
        "id", "title", "poster_path",
        F.col("popularity").cast("double").alias("popularity"),
        F.col("row_ord").cast("long").alias("row_ord"),
    )


def fit(spark: SparkSession, items: DataFrame, corpus: DataFrame, preset: Preset, path: str,
        stop_words=ENGLISH_STOP_WORDS) -> Model:
    """Fit TF-IDF on ``corpus`` (id, soup; a row for each of ``items``), write the model tables and load them back.

    Raises ``EmptyVocabularyError`` when no term survives stop-word removal."""
    checkpoint_dir(spark)
    items, n_items = write_and_count(items.select(*ITEM_COLUMNS), os.path.join(path, "items"))
    # tf feeds both the vocabulary and the weights; a reliable checkpoint keeps its id
    # partitioning and means a lost executor never re-tokenizes the corpus.
    tf = tfidf.term_counts(corpus, "soup", stop_words, n_items).checkpoint(eager=True)
    vocab, vocab_size = write_and_count(
        tfidf.vocabulary(tfidf.term_stats(tf), preset.max_features, n_items),
        os.path.join(path, "vocab"),
    )
    if vocab_size == 0:
        raise tfidf.EmptyVocabularyError("empty vocabulary: no term survives stop-word removal")
    weights, n_weights = write_and_count(tfidf.weights(tf, vocab), os.path.join(path, "weights"))
    params = spark.createDataFrame(
        [(
            preset.name,
            n_items,
            vocab_size,
            preset.max_features,
            preset.row_cap,
            len(stop_words),
            n_weights,
        )],
        "preset string, n_items bigint, vocab_size bigint, max_features int, row_cap int, "
        "stop_words int, n_weights bigint",
    )
    write_table(params.coalesce(1), os.path.join(path, "params"))
    return Model(path=path, preset=preset, items=items, vocab=vocab, weights=weights,
                 params=spark.read.parquet(os.path.join(path, "params")))


def build_model(spark: SparkSession, raw: DataFrame, preset: Preset, path: str) -> Model:
    """Clean a raw catalog, pick the preset's corpus, build soups and fit the model into the
    new folder ``path`` (an existing table there is an error; see ``sources.tables.fresh_dir``).

    The cleaned catalog is written next to the model, so the raw one is cleaned once; the staged
    preset also writes its ``soups``."""
    return build_from_cleaned(spark, write_and_read(cat.clean_catalog(raw), os.path.join(path, "cleaned")), preset, path)


def build_from_cleaned(spark: SparkSession, cleaned: DataFrame, preset: Preset, path: str) -> Model:
    """``build_model`` from a catalog that is already cleaned and written."""
    if preset.row_cap is None:
        soups = write_and_read(sp.soup_table(cleaned, preset.soup_order), os.path.join(path, "soups"))
        items = items_of(cleaned)
        corpus = soups.select("id", "soup")
    else:
        rows = write_and_read(deployed_corpus(cleaned, preset), os.path.join(path, "corpus"))
        items = items_of(rows)
        corpus = sp.with_soup(rows, preset.soup_order).select("id", "soup")
    return fit(spark, items, corpus, preset, path)


def vectorize_soups(spark: SparkSession, soups: DataFrame, preset: Preset, path: str) -> Model:
    """Fit a model on an existing soup table (id, title, soup, poster_path, popularity)."""
    items = soups.select(
        "id", "title", "poster_path", "popularity", F.lit(None).cast("long").alias("row_ord")
    )
    return fit(spark, items, soups.select("id", "soup"), preset, path)
