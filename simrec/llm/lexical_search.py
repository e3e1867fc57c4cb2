"""Reversed lexical search: the best documents for every item of a stored query set.

The items are few and the documents many, so the items are what gets indexed.  An inverted index over
the items' terms is broadcast and the documents stream past it.  A first pass counts in how many
documents each of those terms occurs; a second one scores every document against the items that share a
term with it and keeps a bounded heap of the best documents per item.  Only the heaps are shuffled.

Items are indexed in blocks of about ``BLOCK_TERMS`` terms, each with its own two passes, so what is
broadcast doesn't grow with the number of items.

A term is a run of letters and digits; every character outside ASCII counts as a letter, and only A-Z
are lower-cased.  Scores are whole numbers, so equal documents tie exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.llm.storage import saved
from simrec.llm.words import text_slices, word_hashes, word_spans

TOP = 10
BLOCK_TERMS = 1 << 20
#: Scores (documents times items) held at a time.
CELLS = 1 << 22
#: Stands for a null doc_id, which sorts before all others.
NO_ID = np.iinfo(np.int64).min
DOCUMENTS, TERMS = -1, -2

_BYTE = np.arange(256, dtype=np.uint8)
_LETTER = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE > 127)
#: Bytes that separate terms become spaces.
_SPACED = np.where(_LETTER, _BYTE, 32).astype(np.uint8)


@dataclass
class ItemIndex:
    """Sorted term hashes; term i occurs ``times`` in the ``items`` from postings at[i] to at[i + 1]."""

    ids: list[int | None]
    terms: np.ndarray
    at: np.ndarray
    items: np.ndarray
    times: np.ndarray


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and for each text where its terms begin."""
    data = _SPACED[data]
    starts, ends, at = word_spans(data, bounds)
    return word_hashes(data, starts, ends, lower=True), at


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column(1)):
            terms, at = _terms(data, bounds)
            owner = pa.array(np.repeat(np.arange(first, end), np.diff(at)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(terms.view(np.int64))],
                                             names=["item_id", "term"])


def _index_block(rows: pa.Table) -> ItemIndex:
    """Index of one block's (item_id, term, times) rows."""
    ids = pc.unique(rows["item_id"])
    item = pc.index_in(rows["item_id"], value_set=ids).to_numpy()
    term = rows["term"].to_numpy().view(np.uint64)
    order = np.lexsort((item, term))
    terms, at = np.unique(term[order], return_index=True)
    return ItemIndex(ids.to_pylist(), terms, np.append(at, len(order)), item[order], rows["times"].to_numpy()[order])


def _matches(known: np.ndarray, data: np.ndarray,
             bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, place in ``known`` and count of each known term in it."""
    terms, at = _terms(data, bounds)
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = known[place] == terms
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[hit]
    pair, tf = np.unique(place[hit] * (len(at) - 1) + text, return_counts=True)
    return np.diff(at), pair % (len(at) - 1), pair // (len(at) - 1), tf


def _count(index) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        found, documents, total = np.zeros(len(known), dtype=np.int64), 0, 0
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                n, _, place, _ = _matches(known, data, bounds)
                found += np.bincount(place, minlength=len(known))
                documents += int(np.count_nonzero(n))
                total += int(n.sum())
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [DOCUMENTS, TERMS])),
                                          pa.array(np.append(found[some], [documents, total]))], names=["place", "n"])
    return count


def _weights(counts: pa.Table, n_terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of each indexed term, the number of documents with terms and that of all their terms."""
    count = dict(zip(counts["place"].to_pylist(), counts["n"].to_pylist()))
    documents, total = count.pop(DOCUMENTS, 0), count.pop(TERMS, 0)
    weight = np.zeros(n_terms, dtype=np.int64)
    for place, df in count.items():
        weight[place] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    return weight, documents, total


def _score(index, weights, top: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        weight, documents, total = weights.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in items.ids]
        floor = np.ones(len(heaps), dtype=np.int64)
        rows = max(1, CELLS // len(heaps))
        for batch in batches:
            ids = pc.fill_null(batch.column(0), NO_ID).to_numpy()
            for first, _, data, bounds in text_slices(batch.column(1)):
                n, text, place, tf = _matches(items.terms, data, bounds)
                norm = 25 + 75 * n * documents // max(total, 1)
                part = weight[place] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[text]))
                for low in range(0, len(n), rows):
                    here = np.flatnonzero((text >= low) & (text < low + rows))
                    scores = np.zeros((min(rows, len(n) - low), len(heaps)), dtype=np.int64)
                    runs = np.flatnonzero(np.diff(place[here], prepend=-1))
                    for run in np.split(here, runs[1:]) if len(here) else []:
                        posted = slice(items.at[place[run[0]]], items.at[place[run[0]] + 1])
                        scores[np.ix_(text[run] - low, items.items[posted])] += np.outer(part[run], items.times[posted])
                    for row, item in zip(*np.nonzero(scores >= floor)):
                        heap, entry = heaps[item], (int(scores[row, item]), -int(ids[first + low + row]))
                        if len(heap) < top:
                            heapq.heappush(heap, entry)
                        else:
                            heapq.heappushpop(heap, entry)
                        if len(heap) == top:
                            floor[item] = heap[0][0]
        best = [(i, -doc, s) for i, heap in enumerate(heaps) for s, doc in heap]
        item, doc, points = np.array(best, dtype=np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [pa.array([items.ids[i] for i in item], pa.int64()), pa.array(doc, mask=doc == NO_ID), pa.array(points)],
            names=["item_id", "doc_id", "score"])
    return score


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the ``top`` highest-scoring documents of every item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.  A term's weight
    falls with the number of documents that hold it, and a document's score for it rises with its count
    there, less so in long documents.  A term repeated in an item counts as often.  Only documents with a
    score above 0 are listed, equal scores by ascending doc_id (null first); an item without any has no
    rows.  Null and empty texts match nothing.  Equal item rows count once, other rows that share an
    item_id are one item with the terms of all of them.  Documents that repeat a doc_id are ranked one
    by one."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    terms = saved(
        items.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(_item_terms, "item_id long, term long")
        .groupBy("item_id", "term").agg(F.count("*").alias("times")), "item-terms")
    blocks = -(-terms.count() // block_terms)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for number in range(blocks):
        rows = terms.where(block == number).toArrow()
        if not len(rows):
            continue
        index = spark.sparkContext.broadcast(_index_block(rows))
        counts = docs.select("text").mapInArrow(_count(index), "place long, n long").groupBy("place").agg(
            F.sum("n").alias("n")).toArrow()
        weights = spark.sparkContext.broadcast(_weights(counts, len(index.value.terms)))
        found.append(docs.mapInArrow(_score(index, weights, top), "item_id long, doc_id long, score long"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
