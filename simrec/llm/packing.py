"""Packing documents into training sequences of a fixed length with little padding.

A document's ids are cut into full windows and one remainder.  How many remainders there are of each
length is all that packing needs to know: at most ``WINDOW`` numbers, whatever the corpus.  Windows
are filled by minimum bin slack: the longest remaining length is set, and a subset-sum over the
lengths left, held as the bits of one integer, finds the multiset that comes closest to filling the
window.  The same multiset is used for as many windows as its lengths last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.pieces import word_encoder
from simrec.llm.storage import saved
from simrec.operators.ordering import running_total

WINDOW = 4096
END_ID = 2
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])


def _fill(capacity: int, left: dict[int, int]) -> dict[int, int]:
    """The multiset of lengths in ``left`` whose sum is closest to ``capacity`` from below."""
    reach, steps = 1, []
    inside = (1 << (capacity + 1)) - 1
    for length in sorted((x for x in left if x <= capacity), reverse=True):
        copies, take = min(left[length], capacity // length), 1
        while copies:
            take = min(take, copies)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & inside
            copies -= take
            take *= 2
        if reach >> capacity & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return used


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """How to place the pieces of each length: rows (length, first piece, per window, first window,
    offset), sorted.  Pieces of a length from ``first piece`` on go ``per window`` to a window."""
    left, rows, at = dict(counts), [], 0
    placed = dict.fromkeys(counts, 0)
    while left:
        longest = max(left)
        rest = {k: v - (k == longest) for k, v in left.items() if v > (k == longest)}
        used = _fill(window - longest, rest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            rows.append((length, placed[length], n, at, offset))
            offset += length * n
            placed[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        at += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _cut(tokenizer_dir: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_dir)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(x.as_py() for x in batch.column(1))):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, WINDOW):
                    piece = ids[4 * start:4 * (start + WINDOW)]
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(zip(*rows), _PIECES)], schema=_PIECES)
    return cut


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Sequences of at most 4096 ids from ``docs`` (doc_id, text); one row per piece of a document.

    doc_id, start (ids of the document before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens (ids of the document with its end id),
    sequence_id (from 0) and offset (where in the sequence it begins).  Each sequence is filled
    gaplessly from 0.  A null or empty text is its end id alone.  Rows that repeat a doc_id are
    packed separately.  Other columns are ignored, and an empty table gives no rows."""
    pieces = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(tokenizer_dir), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_windows(counts)
    lengths = np.array(sorted(counts), dtype=np.int64)
    shorter = np.cumsum([0, *(counts[x] for x in lengths.tolist())])
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        size = length.to_numpy()
        number = position.to_numpy() - shorter[np.searchsorted(lengths, size)]
        row = plan[np.searchsorted(keys, size << 48 | number, side="right") - 1]
        window, slot = np.divmod(number - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + window, "offset": row[:, 4] + slot * size})

    order = ["length", "doc_id", "start", "ids_crc32"]
    return running_total(pieces, order, name="position").withColumn(
        "placed", place("length", "position")).select(*_PIECES.names, "placed.sequence_id", "placed.offset")
