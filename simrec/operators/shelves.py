"""Groups of similar items: spherical k-means over sparse unit vectors.

Spark holds the items; only the centres, at most shelves x vocabulary numbers, travel between the rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A centre counts as better only beyond this; the search ends when at most this share of items has a better one.
BETTER = 1e-6
MAY_MOVE = 0.0005
SLICE_ITEMS = 1000


def item_vectors(weights: DataFrame) -> DataFrame:
    """id, terms and weights (by ascending term) of every item in a table of id, term_id, weight."""
    entries = F.array_sort(F.collect_list(F.struct("term_id", "weight")))
    return weights.groupBy("id").agg(entries.alias("v")).select("id", F.col("v.term_id").alias("terms"), F.col("v.weight").alias("weights"))


def _fits(batches: Iterator[pa.RecordBatch], *centres: np.ndarray) -> Iterator[tuple]:
    """Ids, terms, weights and bounds of some items, and their products with all columns of each of ``centres``."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ITEMS):
            ids, terms, weights = batch.slice(at, SLICE_ITEMS).columns
            sizes = terms.value_lengths().to_numpy()
            terms, weights = terms.flatten().to_numpy(), weights.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            yield ids, terms, weights, sizes, *(np.add.reduceat(c[terms] * weights[:, None], starts) for c in centres)


def _round(state) -> Callable:
    """Sums of the vectors nearest to each centre; under shelf -1 how many items left their shelf for a better one.

    The number of items on a shelf stands under term -1."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, now = state.value
        n_terms, k = now.shape
        total, count, moved = np.zeros(k * n_terms), np.zeros(k), 0
        for _, terms, weights, sizes, old, new in _fits(batches, before, now):
            best, item = new.argmax(axis=1), np.arange(len(sizes))
            moved += int((new[item, best] - new[item, old.argmax(axis=1)] > BETTER).sum())
            count += np.bincount(best, minlength=k)
            total += np.bincount(np.repeat(best, sizes) * n_terms + terms, weights, k * n_terms)
        used, shelves = np.flatnonzero(total), np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([[-1], shelves, used // n_terms]).astype(np.int32)),
            pa.array(np.concatenate([[-1], np.full(len(shelves), -1), used % n_terms]).astype(np.int32)),
            pa.array(np.concatenate([[moved], count[shelves], total[used]]).astype(np.float64))], names=["shelf", "term_id", "value"])
    return add


def _place(state) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, sizes, old, new in _fits(batches, *state.value):
            shelf = old.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(shelf.astype(np.int32)), pa.array(new[np.arange(len(sizes)), shelf])], names=["id", "shelf", "fit"])
    return place


def _as_columns(rows: list, n_terms: int) -> np.ndarray:
    """One column of unit length for each of a few items."""
    out = np.zeros((n_terms, len(rows)))
    for i, row in enumerate(rows):
        out[row.terms, i] = row.weights
    return out / np.linalg.norm(out, axis=0)


def shelve(vectors: DataFrame, n_terms: int, shelves: int) -> tuple[DataFrame, np.ndarray]:
    """id, shelf, fit of every item of ``vectors`` (see ``item_vectors``), and the centres as columns.

    A centre is the sum of its shelf's vectors, scaled to unit length; fit is an item's product with it.
    There are as many shelves as distinct vectors if those are fewer, and none is empty.  The search starts
    from items in an order that only their ids decide, and ends when hardly an item has a better shelf."""
    spark = vectors.sparkSession
    placed = lambda state: vectors.mapInArrow(_place(state), "id long, shelf int, fit double")
    distinct = vectors.groupBy("terms", F.transform("weights", lambda w: F.round(w, 12)).alias("weights")).agg(F.min("id").alias("id"))
    now = _as_columns(distinct.orderBy(F.xxhash64("id"), "id").limit(shelves).collect(), n_terms)
    if not now.shape[1]:
        return vectors.select("id", F.lit(0).alias("shelf"), F.lit(0.0).alias("fit")), now
    n_items = vectors.count()
    before, settled = now, False
    while True:
        state = spark.sparkContext.broadcast((before, now))
        found = vectors.mapInArrow(_round(state), "shelf int, term_id int, value double").groupBy("shelf", "term_id").agg(
            F.sum("value").alias("value")).toArrow()
        shelf, term, value = (found[c].to_numpy() for c in ("shelf", "term_id", "value"))
        if settled and value[shelf == -1].sum() <= MAY_MOVE * n_items:
            return placed(state), now
        entry = term >= 0
        sums = np.zeros_like(now)
        sums[term[entry], shelf[entry]] = value[entry]
        empty = np.setdiff1d(np.arange(now.shape[1]), shelf)
        settled = not len(empty)
        if len(empty):
            # The items that fit worst begin the empty shelves anew.
            worst = placed(state).join(distinct, "id").orderBy("fit", "id").limit(len(empty)).collect()
            sums[:, empty] = _as_columns(worst, n_terms)
        state.unpersist()
        before, now = now, sums / np.linalg.norm(sums, axis=0)
