"""Byte-level BPE over merge ranks, with decoding back to bytes.

The pairs of neighbouring parts wait in one bucket per merge rank.  A two-level bitmap says which
buckets hold anything, so the next rank is two find-first-set steps, and a merge touches only its two
neighbours in a linked list.  An entry whose pair has changed meanwhile is skipped when it comes up.
The cost of a pre-token is thus near its length, also where white space never splits one.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import struct
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.pieces import SPACED_WORDS, PieceEncoder, by_words, spaced_pieces

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_OUT = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                  ("decoded_sha256", pa.string())])


class RankQueue:
    """Positions by merge rank; ``pop`` gives the lowest rank's first position."""

    def __init__(self) -> None:
        self.groups = 0
        self.ranks: dict[int, int] = {}
        self.positions: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.positions.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.positions[rank] = [position]
        group = rank >> 8
        self.ranks[group] = self.ranks.get(group, 0) | 1 << (rank & 255)
        self.groups |= 1 << group

    def pop(self) -> tuple[int, int]:
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.ranks[group]
        low = bits & -bits
        rank = group << 8 | low.bit_length() - 1
        bucket = self.positions[rank]
        position = heappop(bucket)
        if not bucket:
            self.ranks[group] = bits ^ low
            if bits == low:
                self.groups ^= 1 << group
        return rank, position


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: always merge the leftmost pair of the lowest rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    pair: list[int | None] = [ranks.get(piece[i:i + 2]) for i in range(n - 1)] + [None, None]
    queue = RankQueue()
    for i, rank in enumerate(pair):
        if rank is not None:
            queue.push(rank, i)
    while queue.groups:
        rank, i = queue.pop()
        if pair[i] != rank:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        pair[gone] = None
        pair[i] = ranks.get(piece[i:after[end]]) if end < n else None
        if pair[i] is not None:
            queue.push(pair[i], i)
        left = before[i]
        if left >= 0:
            pair[left] = ranks.get(piece[left:end])
            if pair[left] is not None:
                queue.push(pair[left], left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def rank_encoder(path: str) -> tuple[PieceEncoder, np.ndarray]:
    """Encoder by a rank file and the bytes of each id; one per process."""
    ranks = read_ranks(path)

    def encode_word(word: str) -> bytes:
        ids = merge_pairs(word.encode("utf-8", "replace"), ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    tokens = np.empty(max(ranks.values()) + 1, dtype=object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return PieceEncoder(spaced_pieces, by_words(encode_word, SPACED_WORDS)), tokens


def encode_and_decode(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every row of ``docs`` (doc_id, text).

    The first digest is over the ids as little-endian unsigned 32-bit integers, the second over the
    bytes that they decode to.  A null text is empty and has no ids.  Other columns are ignored."""
    path = os.path.join(tokenizer_dir, RANKS_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = rank_encoder(path)
        for batch in batches:
            counts, digests, decoded = [], [], []
            for ids in encoder(x.as_py() for x in batch.column(1)):
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(b"".join(tokens[np.frombuffer(ids, "<u4")])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(decoded, pa.string())], schema=_OUT)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
