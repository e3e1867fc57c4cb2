"""TF-IDF fitting as DataFrame operators.

The vectors match a classic smoothed TF-IDF with a frequency-capped vocabulary:

* tf     raw count of a term in an item (stop words removed first);
* cf, df total count and number of items holding the term;
* vocab  the ``max_features`` terms of highest cf, ties by term in code-point order;
* idf    ln((1 + N) / (1 + df)) + 1, with N counting every item, token-less ones included;
* weight tf * idf scaled to unit Euclidean length per item over the vocabulary terms.

Vectors are stored long: one ``(id, term, term_id, weight)`` row per non-zero entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import ENGLISH_STOP_WORDS
from simrec.functions import remove_stop_words, tokenize
from simrec.operators.ordering import running_total


# Most items whose terms one task counts and weighs.
ITEMS_PER_TASK = 20_000


class EmptyVocabularyError(ValueError):
    """Raised when no term survives stop-word removal: there is nothing to vectorize."""


def tokens(corpus: DataFrame, text_col: str = "soup") -> DataFrame:
    """id, tokens: every word token of each item's text, in order, repeats kept."""
    return corpus.select("id", tokenize(text_col).alias("tokens"))


def terms(corpus: DataFrame, text_col: str = "soup", stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """id, terms: the tokens without stop words, order and repeats kept."""
    return corpus.select("id", remove_stop_words(tokenize(text_col), stop_words).alias("terms"))


def term_counts(corpus: DataFrame, text_col: str = "soup", stop_words=ENGLISH_STOP_WORDS, n_items: int = 0) -> DataFrame:
    """id, term, tf for every term occurring in an item.

    The narrow (id, terms) rows are hash-partitioned by id once; counting per (id, term) and
    the later per-item normalization then run inside those partitions without another shuffle.
    With ``n_items``, a task of a large corpus gets ``ITEMS_PER_TASK`` items: texts shuffle small and count
    large, so partitions that adaptive execution merges by their size would take too much memory."""
    tasks = -(-n_items // ITEMS_PER_TASK)
    by_id = ("id",) if tasks <= 1 else (max(tasks, corpus.sparkSession.sparkContext.defaultParallelism), "id")
    per_item = terms(corpus, text_col, stop_words).repartition(*by_id)
    # explode_outer: a plain explode lets the optimizer infer ``size(terms) > 0`` and push
    # that filter below the repartition, which tokenizes every text twice.
    return (
        per_item.select("id", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("id", "term")
        .agg(F.count("*").alias("tf"))
    )


def term_stats(tf: DataFrame) -> DataFrame:
    """term, cf, df over the corpus; partial aggregation keeps frequent terms cheap."""
    return tf.groupBy("term").agg(F.sum("tf").cast("long").alias("cf"), F.count("*").alias("df"))


def vocabulary(stats: DataFrame, max_features: int, n_items: int) -> DataFrame:
    """The capped vocabulary: term, term_id (code-point order), cf, df, idf.

    Terms are ranked by a range-partitioned sort.  At most ``max_features`` rows remain, which bounds
    the numbering window below and every later broadcast of the vocabulary."""
    ranked = running_total(stats, [F.col("cf").desc(), F.col("term").asc()], name="position")
    kept = ranked.where(F.col("position") < max_features)
    term_id = F.row_number().over(Window.orderBy("term")) - 1
    idf = F.log((F.lit(1.0) + F.lit(float(n_items))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return kept.select(
        "term", term_id.cast("int").alias("term_id"), "cf", "df", idf.alias("idf")
    )


def weights(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """id, term, term_id, weight: unit-length TF-IDF entries over the vocabulary terms.

    ``vocab`` is at most ``max_features`` rows, so it is broadcast and the tf table is never
    shuffled for the lookup; the per-item norm is a window over one item's terms, which the
    vocabulary cap bounds."""
    v = F.broadcast(vocab.select("term", "term_id", "idf"))
    raw = tf.join(v, "term").select("id", "term", "term_id", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    return raw.select("id", "term", "term_id", (F.col("w") / norm).alias("weight"))
