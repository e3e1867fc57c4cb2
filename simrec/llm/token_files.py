"""Token ids stored as canonical Huffman codes, in ascending doc_id order.

Two tables form a store.  ``codes`` has the code length of every id that occurs, from counts over the
whole corpus and at most 16 bits; canonical order gives the codes themselves.  ``blocks`` has one
independent block per document: its code bits and the bit offset of every 256th id, so that a reader
decodes all of these runs side by side with one table lookup an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.pieces import byte_encoder
from simrec.llm.storage import saved
from simrec.operators.ordering import running_total
from simrec.session import workspace
from simrec.sources.tables import fresh_dir, write_table

END_ID = 2
LONGEST = 16
RUN = 256
GROUP_BYTES = 4 << 20
_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
_BLOCKS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("runs", pa.binary()), ("bits", pa.binary())])
_READ = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _tokenize(tokenizer_dir: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(tokenizer_dir), np.array([END_ID], dtype="<u2").tobytes()
        for batch in batches:
            ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() + end
                   for x in encoder(t.as_py() for t in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], schema=_IDS)
    return tokenize


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for ids in batch.column(0):
            total += np.bincount(np.frombuffer(ids.as_py(), "<u2"), minlength=1 << 16) if len(
                ids.as_buffer()) > 1 << 16 else 0
        short = b"".join(x.as_py() for x in batch.column(0) if len(x.as_buffer()) <= 1 << 16)
        total += np.bincount(np.frombuffer(short, "<u2"), minlength=1 << 16)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])


def code_lengths(weights: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive weights, by package-merge."""
    n = len(weights)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(weights, kind="stable")
    coins = weights[order].astype(np.int64)
    packages, levels = np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([coins, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < n)
        ranked = both[rank]
        packages = ranked[:len(ranked) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_coin in reversed(levels):
        used = int(is_coin[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code << 5 | length) by id, and (id << 5 | length) by the next 16 bits of a stream."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order], lengths[order]
    spans = 1 << (LONGEST - lengths)
    first = np.cumsum(spans) - spans
    by_id = np.zeros(1 << 16, dtype=np.int64)
    by_id[ids] = (first >> (LONGEST - lengths)) << 5 | lengths
    by_bits = np.zeros(1 << LONGEST, dtype=np.int64)
    by_bits[:spans.sum()] = np.repeat(ids << 5 | lengths, spans)
    return by_id, by_bits


def _groups(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``GROUP_BYTES`` of binary data."""
    sizes = np.cumsum([0, *(len(x.as_buffer()) for x in column)])
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(sizes, sizes[first] + GROUP_BYTES, side="right")) - 1)
        yield first, end
        first = end


def encode_ids(texts: list[bytes], by_id: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Code bits of each id sequence (16-bit ids, never empty) and the bit offsets of its runs."""
    n = np.array([len(x) // 2 for x in texts])
    code = by_id[np.frombuffer(b"".join(texts), "<u2")]
    size = code & 31
    ends = np.cumsum(size)
    begins = ends - size
    first = np.cumsum(n) - n
    base = begins[first]
    words = (ends[first + n - 1] - base + 31) >> 5
    word_at = np.cumsum(words) - words
    within = begins - np.repeat(base, n)
    at = within + np.repeat(word_at << 5, n)
    value = (code >> 5).astype(np.uint64) << (64 - (at & 31) - size).astype(np.uint64)
    word = at >> 5
    run = np.flatnonzero(np.diff(word, prepend=-1))
    stream = np.zeros(int(words.sum()) + 1, dtype=np.uint64)
    stream[word[run]] += np.add.reduceat(value >> np.uint64(32), run)
    stream[word[run] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), run)
    data = stream.astype(">u4").tobytes()
    bits = [data[4 * a:4 * (a + w)] for a, w in zip(word_at.tolist(), words.tolist())]
    runs = [within[a:a + k:RUN].astype("<i8").tobytes() for a, k in zip(first.tolist(), n.tolist())]
    return bits, runs


def decode_ids(bits: list[bytes], runs: list[bytes], n: np.ndarray, by_bits: np.ndarray) -> list[np.ndarray]:
    """The id sequences behind ``encode_ids``' output; all runs advance together."""
    data = np.frombuffer(b"".join(bits) + bytes(4), np.uint8).astype(np.uint32)
    ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    base = np.cumsum([0, *map(len, bits)])[:-1] * 8
    per = (n + RUN - 1) // RUN
    at = np.frombuffer(b"".join(runs), "<i8") + np.repeat(base, per)
    size = np.full(len(at), RUN)
    size[np.cumsum(per) - 1] = n - (per - 1) * RUN
    order = np.argsort(-size, kind="stable")
    at, active = at[order], np.searchsorted(-size[order], -np.arange(RUN), side="left")
    out = np.zeros((RUN, len(at)), dtype=np.uint32)
    for step in range(RUN):
        k = active[step]
        if not k:
            break
        here = at[:k]
        found = by_bits[(ahead[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(16)]
        out[step, :k] = found >> 5
        here += found & 31
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    flat = out.T[back].ravel()
    starts = (np.cumsum(per) - per) * RUN
    return [flat[a:a + k] for a, k in zip(starts.tolist(), n.tolist())]


def write_token_files(docs: DataFrame, tokenizer_dir: str, path: str) -> None:
    """Store the ids of ``docs`` (doc_id, text), each with the end id 2, under the new folder ``path``.

    A null text is empty and has its end id alone.  Rows that repeat a doc_id get a block each."""
    ids = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokenize(tokenizer_dir), "doc_id long, ids binary"), "token-ids")
    counts = ids.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = np.array([tuple(r) for r in counts.collect()], dtype=np.int64).reshape(-1, 2)
    lengths = code_lengths(rows[:, 1])
    by_id, _ = canonical_codes(rows[:, 0], lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in _groups(batch.column(1)):
                texts = batch.column(1)[first:end].to_pylist()
                bits, runs = encode_ids(texts, by_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array([len(x) // 2 for x in texts], pa.int64()),
                     pa.array(runs, pa.binary()), pa.array(bits, pa.binary())], schema=_BLOCKS)

    codes = docs.sparkSession.createDataFrame(
        [(int(a), int(b)) for a, b in zip(rows[:, 0], lengths)], "id long, length long")
    write_table(codes.coalesce(1), f"{path}/codes")
    # Sorted before they are encoded, as the bounds of the ranges come from another look at the input.
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_table(ordered.mapInArrow(encode, "doc_id long, n long, runs binary, bits binary"), f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids_crc32 of every stored document."""
    codes = np.array([tuple(r) for r in spark.read.parquet(f"{path}/codes").select("id", "length").collect()],
                     dtype=np.int64).reshape(-1, 2)
    _, by_bits = canonical_codes(codes[:, 0], codes[:, 1])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in _groups(batch.column(3)):
                part = batch.slice(first, end - first)
                n = part.column(1).to_numpy()
                ids = decode_ids(part.column(3).to_pylist(), part.column(2).to_pylist(), n, by_bits)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
                    schema=_READ)

    read = saved(spark.read.parquet(f"{path}/blocks").select("doc_id", "n", "runs", "bits").mapInArrow(
        decode, "doc_id long, n_tokens long, ids_crc32 long"), "token-counts")
    return running_total(read, ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def token_file_round_trip(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Write the token files of ``docs`` to a new folder of the work folder and read them back."""
    path = fresh_dir(workspace(docs.sparkSession), "token-files")
    write_token_files(docs, tokenizer_dir, path)
    return read_token_files(docs.sparkSession, path)
