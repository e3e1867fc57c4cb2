"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters of a text is hashed, and of each ``WINDOW`` successive hashes the
smallest is selected, the rightmost one of equals.  What is selected depends on the characters near it
alone, so texts that share a passage of ``GRAM + WINDOW - 1`` = 51 characters share at least one selected
hash, wherever the passage stands.  The positions are kept, which tells where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.words import range_hashes

GRAM = 20
WINDOW = 32
#: Characters hashed at a time.
BLOCK = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes (32 bits) of a text and their positions, by position.

    A text of fewer than ``GRAM`` characters is hashed as a whole, one with fewer than ``WINDOW`` hashes
    has one selected, and an empty text has none."""
    gram = min(GRAM, len(text))
    found = []
    last = max(len(text) - gram - WINDOW + 1, 0)
    for start in range(0, last + 1 if text else 0, BLOCK):
        # A block selects for the windows that begin in it, so it reaches into the next one.
        block = text[start:start + BLOCK + gram + WINDOW - 2]
        chars = np.frombuffer(block.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        at = np.arange(len(block) - gram + 1)
        least = range_hashes(chars, at, at + gram) & ~_LOW | (_LOW - (at + start).astype(np.uint64))
        width = 1
        while width < WINDOW and len(least) > 1:
            step = min(width, WINDOW - width, len(least) - 1)
            least = np.minimum(least[:-step], least[step:])
            width += step
        found.append(least)
    least = np.concatenate([*found, np.empty(0, np.uint64)])
    least = least[np.diff(least, prepend=~least[:1]) != 0]
    return least >> np.uint64(32), _LOW - (least & _LOW)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of two fingerprints' distinct hashes that both have: twice the common ones by all of both.

    1.0 for two empty fingerprints."""
    one, other = np.unique(one), np.unique(other)
    total = len(one) + len(other)
    return 2 * len(np.intersect1d(one, other, assume_unique=True)) / total if total else 1.0


def written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: position:hash, the hash in hexadecimal, joined by commas."""
    return ",".join([f"{p}:{h:08x}" for p, h in zip(positions.tolist(), hashes.tolist())])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``fingerprint``: an array of structs (position, hash) by position.

    A null or empty text has an empty one.  An earlier column of that name is replaced; all others stay."""
    @F.pandas_udf("array<struct<position:long,hash:long>>")
    def select(text: pd.Series) -> pd.Series:
        return pd.Series([[{"position": p, "hash": h} for h, p in zip(*(x.tolist() for x in winnow(t or "")))]
                          for t in text], dtype=object)

    return docs.withColumn("fingerprint", select("text"))


def _range_of(bounds: np.ndarray) -> Callable:
    """Number of the range of a key, the first one for lesser keys, and whether the key is its bound."""
    @F.pandas_udf("bucket int, bound boolean")
    def find(key: pd.Series) -> pd.DataFrame:
        at = np.maximum(np.searchsorted(bounds, key.to_numpy(), side="right") - 1, 0)
        return pd.DataFrame({"bucket": at.astype(np.int32), "bound": bounds[at] == key.to_numpy()})

    return find


def _in_order(docs: DataFrame) -> DataFrame | None:
    """key, text, bucket, borrowed: ``docs`` by ascending key in range partitions, each followed by the row
    that comes next; None for an empty table.

    The bounds are keys of the table, so the rows that a neighbouring partition needs too are those that
    equal a bound.  After the last row comes the first one again."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / partitions) for i in range(partitions)])
    near = docs.agg(F.percentile_approx("key", shares).alias("bounds")).first()["bounds"]
    if not near:
        return None
    # Percentiles of large keys are rounded; the least key of each range is one of the table.
    ranges = docs.select("key", _range_of(np.unique(near))("key").alias("at"))
    bounds = np.array(sorted(r.least for r in ranges.groupBy("at.bucket").agg(F.min("key").alias("least")).collect()))
    bucket = _range_of(bounds)
    own = F.struct(F.col("at.bucket").alias("bucket"), F.lit(False).alias("borrowed"))
    before = F.struct(F.pmod(F.col("at.bucket") - 1, F.lit(len(bounds))).alias("bucket"), F.lit(True).alias("borrowed"))
    placed = docs.withColumn("at", bucket("key")).select(
        "key", "text", F.explode(F.when(F.col("at.bound"), F.array(own, before)).otherwise(F.array(own))).alias("to"))
    return (placed.select("key", "text", "to.*").repartitionById(len(bounds), "bucket")
            .sortWithinPartitions("bucket", "borrowed", "key", "text"))


_EDITS = pa.schema([("key", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
_EDITS_DDL = ("key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every text of a partition that another follows."""
    bucket = before = None
    for batch in batches:
        out = []
        for key, text, here, borrowed in zip(*(column.to_pylist() for column in batch.columns)):
            if here != bucket:
                bucket, before = here, None
            elif before is None:
                continue
            selected = winnow(text)
            if before is not None:
                last_key, last, prints = before
                kept = len(last) - len(last) // 4
                edited = last[:kept] + text[:len(last) - kept]
                new = winnow(edited)
                out.append((last_key, len(last), hashlib.sha256(edited.encode()).hexdigest(), written(*prints),
                            written(*new), likeness(prints[0], new[0]), likeness(prints[0], selected[0])))
            before = None if borrowed else (key, text, selected)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t.type) for c, t in zip(zip(*out) if out else [[]] * len(_EDITS), _EDITS)], schema=_EDITS)


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """How far every document's fingerprint outlasts an edit, and how it differs from another document's.

    The edit replaces the last quarter of a text by the beginning of the next document's, by ascending
    doc_id; the first one follows the last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (both written as position:hash), near_edited and near_next: the likeness, from 0 to
    1, to the edited text's and to the next document's fingerprint.

    A null text counts as empty.  Null doc_ids come first, and rows that repeat a doc_id follow each other
    by text.  A single document is followed by itself.  Other columns are ignored."""
    least = np.iinfo(np.int64).min
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = _in_order(keyed)
    edits = docs.sparkSession.createDataFrame([], _EDITS_DDL) if ordered is None else ordered.mapInArrow(_edit, _EDITS_DDL)
    return edits.select(F.when(F.col("key") != least, F.col("key")).alias("doc_id"), *_EDITS.names[1:])
