"""Which word shingles of a text unit occur in other units too.

A shingle that occurs once in the corpus can't be shared, and those are most of them.  Finding the
others means counting every shingle once, so they travel packed: each task sends one binary row per
hash bucket and text slice (six bytes a shingle) instead of one row per shingle, a bucket is
counted with one sort, and only repeated shingles travel back to their slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.llm.words import (
    line_bounds, mix, range_hashes, text_slices, windows, word_hashes, word_spans,
)

BUCKET_BYTES = 16 << 20
_TOKEN_BITS = np.uint64(48)
PACKED = pa.schema([("bucket", pa.int64()), ("slice", pa.int64()), ("units", pa.binary()),
                     ("low", pa.binary()), ("high", pa.binary()), ("counts", pa.binary())])
PACKED_DDL = "bucket long, slice long, units binary, low binary, high binary, counts binary"
_UNITS_DDL = ("doc_id long, part int, n int, print1 long, print2 long, "
              "tokens array<long>, counts array<int>")
_UNITS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("n", pa.int32()),
                    ("print1", pa.int64()), ("print2", pa.int64()),
                    ("tokens", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))])


def text_buckets(docs: DataFrame, column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> int:
    """Number of hash buckets for a corpus, so that one holds about ``bucket_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               -(-total // bucket_bytes))


def unit_shingles(data: np.ndarray, bounds: np.ndarray, width: int,
                  short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Unit and 48-bit hash of each unit's distinct ``width``-word shingles, sorted by both.

    A unit with fewer words has its whole word sequence as its one shingle, or none without
    ``short``; a unit without words has none."""
    starts, ends, at = word_spans(data, bounds)
    words = word_hashes(data, starts, ends, lower=True)
    first, unit = windows(at, width)
    few = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < width)) if short else np.empty(0, np.int64)
    begin = np.concatenate([first, at[few]])
    end = np.concatenate([first + width, at[few + 1]])
    unit = np.concatenate([unit, few]).astype(np.uint64)
    token = range_hashes(words, begin, end) >> (np.uint64(64) - _TOKEN_BITS)
    if len(at) <= 1 << 21:
        order = np.argsort((unit << np.uint64(43)) | (token >> np.uint64(5)), kind="stable")
    else:
        order = np.lexsort((token, unit))
    unit, token = unit[order].astype(np.int64), token[order]
    new = np.ones(len(unit), dtype=bool)
    new[1:] = (unit[1:] != unit[:-1]) | (token[1:] != token[:-1])
    return unit[new], token[new]


def pack_tokens(number: int, about: np.ndarray, unit: np.ndarray, token: np.ndarray,
                buckets: int) -> pa.RecordBatch:
    """A slice's tokens (48 bits, with ascending units) by bucket, and ``about`` for its own group."""
    rows = [(-number, number, about.astype(np.int64).tobytes(), None, None, None)]
    bucket = (token % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    unit, token, bucket = unit[order].astype(np.uint32), token[order], bucket[order]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    low, high = token.astype(np.uint32), (token >> np.uint64(32)).astype(np.uint16)
    for b in np.flatnonzero(np.diff(cuts)):
        i, j = cuts[b], cuts[b + 1]
        step = np.diff(unit[i:j], prepend=np.uint32(0))
        rows.append((int(b), number, step.tobytes(), low[i:j].tobytes(), high[i:j].tobytes(), None))
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), PACKED)], schema=PACKED)


def _pack(width: int, buckets: int, by_line: bool) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, end, data, bounds in text_slices(batch.column(1)):
                number += 1
                text = np.arange(end - first)
                part = np.zeros(end - first, dtype=np.int64)
                if by_line:
                    bounds, text, part = line_bounds(data, bounds)
                unit, token = unit_shingles(data, bounds, width, short=not by_line)
                n = np.bincount(unit, minlength=len(text))
                at = np.concatenate([[0], np.cumsum(n)])
                prints = []
                for salt in (1, 2):
                    total = np.zeros(len(token) + 1, dtype=np.uint64)
                    np.cumsum(mix(token + np.uint64(salt << 50)), out=total[1:])
                    prints.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
                about = np.stack([ids[first:end][text], part, n, *prints])
                yield pack_tokens(number, about, unit, token, buckets)
    return pack


def count_repeats(table: pa.Table) -> pa.Table:
    """Keep the shingles of a bucket that two or more units have, with their number of units."""
    if table["bucket"][0].as_py() < 0:
        return table
    low = [np.frombuffer(x, np.uint32) for x in table["low"].to_pylist()]
    high = [np.frombuffer(x, np.uint16) for x in table["high"].to_pylist()]
    token = np.concatenate(low).astype(np.uint64) | (np.concatenate(high).astype(np.uint64) << np.uint64(32))
    order = np.argsort(token)
    ranked = token[order]
    run = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    size = np.diff(np.append(run, len(ranked)))
    count = np.empty(len(token), dtype=np.int32)
    count[order] = np.repeat(size, size)
    rows, at = [], 0
    for number, steps, part in zip(table["slice"].to_pylist(), table["units"].to_pylist(), low):
        here = slice(at, at + len(part))
        at += len(part)
        keep = count[here] > 1
        if keep.any():
            unit = np.cumsum(np.frombuffer(steps, np.uint32), dtype=np.uint32)[keep]
            rows.append((0, number, unit.tobytes(), token[here][keep].tobytes(), None,
                         count[here][keep].tobytes()))
    return pa.Table.from_arrays(
        [pa.array([r[i] for r in rows], t.type) for i, t in enumerate(PACKED)], schema=PACKED)


def _gather(share: int) -> Callable:
    def gather(table: pa.Table) -> pa.Table:
        """One row per unit; shingle lists only where enough of them occur elsewhere."""
        about, units, tokens, counts = None, [], [], []
        for key, unit, token, count in zip(*(table[c].to_pylist() for c in ("bucket", "units", "low", "counts"))):
            if key < 0:
                about = np.frombuffer(unit, np.int64).reshape(5, -1)
            else:
                units.append(np.frombuffer(unit, np.uint32))
                tokens.append(np.frombuffer(token, np.uint64))
                counts.append(np.frombuffer(count, np.int32))
        doc_id, part, n, *prints = about
        unit = np.concatenate([*units, np.empty(0, np.uint32)])
        token = np.concatenate([*tokens, np.empty(0, np.uint64)]).view(np.int64)
        count = np.concatenate([*counts, np.empty(0, np.int32)])
        found = np.bincount(unit, minlength=len(n))
        wanted = (found > 0) & (100 * found >= share * n)
        keep = wanted[unit]
        unit, token, count = unit[keep], token[keep], count[keep]
        order = np.lexsort((token, count, unit))
        ends = np.cumsum(np.where(wanted, found, 0))
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32),
                           mask=np.append(~wanted, False))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (token, count)]
        return pa.Table.from_arrays(
            [pa.array(doc_id), pa.array(part.astype(np.int32)), pa.array(n.astype(np.int32)),
             *map(pa.array, prints), *lists], schema=_UNITS)
    return gather


def shared_shingles(docs: DataFrame, width: int = 5, percent: int = 75, by_line: bool = False) -> DataFrame:
    """doc_id, part, n, print1, print2, tokens, counts of every text (or line) of ``docs``.

    ``docs`` has doc_id and text.  ``part`` is the line number (0 for whole texts; lines of fewer
    than ``width`` words have no shingles), ``n`` the number of distinct shingles and the prints identify the set.  ``tokens`` holds, rarest first,
    the shingles that also occur elsewhere, ``counts`` in how many units; both are null when under
    ``percent`` of the unit's shingles do, as no other unit can then be that similar."""
    buckets = text_buckets(docs)
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pack(width, buckets, by_line), PACKED_DDL)
    counted = packed.groupBy("bucket").applyInArrow(count_repeats, PACKED_DDL)
    return counted.groupBy("slice").applyInArrow(_gather(percent), _UNITS_DDL)


def can_share(other: Column, percent: int = 75) -> Column:
    """Whether a set's ``n`` and ``shared`` columns and those of ``other`` allow the similarity.

    ``shared`` bounds how many of a set's shingles the two can have in common."""
    return ((100 + percent) * F.least(other["shared"], F.col("shared"), other["n"], F.col("n"))
            >= percent * (other["n"] + F.col("n")))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = 75) -> DataFrame:
    """The pairs (a, b) whose shingle sets (id, n, tokens) have the Jaccard similarity.

    The pairs are small but grow by two shingle lists each, so their number of partitions is set."""
    pairs = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a")
    side = [sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"t_{x}"))
            for x in "ab"]
    both = F.size(F.array_intersect("t_a", "t_b"))
    return pairs.join(side[0], "a").join(side[1], "b").where(
        100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")
