"""Removes passages that stand earlier in the corpus, by matching statistics on suffix automata.

A passage is repeated when a window of 20 consecutive words also starts earlier.  One automaton over the
corpus could not be built or broadcast, so the reference text is cut into shards that hold everything a
passage has to be compared with.  Among the six-word runs of each window the one with the least hash is
its anchor; equal windows have equal anchors.  Passages whose anchor occurs once are dropped, the others
meet by anchor.  There they stream past in document order: each is first matched against the suffix
automaton of the earlier ones, which gives the spans of at least 20 words, and then added to it.

An anchor within a very common passage is shared by many texts that differ around it.  Its windows are
dealt out singly by their own words, which keeps every shard small and loses no match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.repeats import PACKED_DDL, count_repeats, pack_tokens, text_buckets
from simrec.llm.words import range_hashes, text_slices, windows, word_hashes, word_spans

WINDOW = 20
ANCHOR = 6
#: Anchors with more occurrences are dealt out by window.
COMMON = 2_000
_PLACE_BITS = np.uint64(26)
_PASSAGES = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("words", pa.binary())])
_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_STARTS = pa.schema([("doc_id", pa.int64()), ("starts", pa.list_(pa.int32()))])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])


def anchored_runs(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, window count and anchor hash of each run of windows with the same anchor.

    ``at`` says where each text's words begin; windows stay inside a text."""
    first, unit = windows(at, WINDOW)
    if not len(first):
        return first, first, np.empty(0, np.uint64)
    place = np.arange(len(words) - ANCHOR + 1)
    anchors = range_hashes(words, place, place + ANCHOR)
    low = (anchors >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
    for step in (1, 2, 4, WINDOW - ANCHOR - 7):
        low = np.minimum(low[:-step], low[step:])
    chosen = (low[first] & np.uint64((1 << 26) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(unit, prepend=-1))
    return first[new], np.diff(np.append(new, len(first))), anchors[chosen[new]]


def _anchors(buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, end, data, bounds in text_slices(batch.column(1)):
                number += 1
                starts, ends, at = word_spans(data, bounds)
                run, _, anchor = anchored_runs(word_hashes(data, starts, ends), at)
                yield pack_tokens(number, np.stack([ids[first:end], at[:-1]]), run, anchor >> np.uint64(16), buckets)
    return pack


def _repeated_starts(table: pa.Table) -> pa.Table:
    """Per document, where the runs with a repeated anchor begin; -1 - start for common anchors."""
    about, runs, counts = None, [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for key, unit, count in zip(*(table[c].to_pylist() for c in ("bucket", "units", "counts"))):
        if key < 0:
            about = np.frombuffer(unit, np.int64).reshape(2, -1)
        else:
            runs.append(np.frombuffer(unit, np.uint32).astype(np.int64))
            counts.append(np.frombuffer(count, np.int32))
    run, count = np.concatenate(runs), np.concatenate(counts)
    order = np.argsort(run)
    run, count = run[order], count[order]
    doc = np.searchsorted(about[1], run, side="right") - 1
    start = run - about[1][doc]
    start = np.where(count > COMMON, -1 - start, start).astype(np.int32)
    found, first = np.unique(doc, return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)).astype(np.int32)), pa.array(start))
    return pa.Table.from_arrays([pa.array(about[0][found]), lists], schema=_STARTS)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column(1)):
            starts, ends, at = word_spans(data, bounds)
            words = word_hashes(data, starts, ends)
            run, size, anchor = anchored_runs(words, at)
            short = (words >> np.uint64(32)).astype("<u4")
            rows: list[tuple] = []
            cuts = np.searchsorted(run, at)
            for i in range(end - first):
                doc = batch.column(0)[first + i].as_py()
                wanted = batch.column(2)[first + i].values.to_numpy()
                own = run[cuts[i]:cuts[i + 1]] - at[i]
                for common in (False, True):
                    chosen = -1 - wanted[wanted < 0] if common else wanted[wanted >= 0]
                    which = np.flatnonzero(np.isin(own, chosen)) + cuts[i]
                    if common:
                        begin = np.concatenate([np.arange(run[k], run[k] + size[k]) for k in which]) if len(which) else which
                        stop, shard = begin + WINDOW, range_hashes(words, begin, begin + WINDOW)
                    else:
                        begin, stop, shard = run[which], run[which] + size[which] + WINDOW - 1, anchor[which]
                    rows += [(s, doc, b - at[i], short[b:e].tobytes())
                             for s, b, e in zip(shard.view(np.int64).tolist(), begin.tolist(), stop.tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t.type) for c, t in zip(zip(*rows), _PASSAGES)], schema=_PASSAGES)


class SuffixAutomaton:
    """All substrings of the word sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _exact(self, p: int, word: int) -> int:
        """The state after ``p`` by ``word`` that holds nothing longer, split off if need be."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._exact(last, word)
                continue
            state, p = self._state(self.length[last] + 1, 0, {}), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = state
                p = self.link[p]
            if p >= 0:
                self.link[state] = self._exact(p, word)
            last = state

    def matched(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest known substring that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield length


class Shard:
    """The passages of one anchor so far; the automaton is built once two of them differ."""

    def __init__(self) -> None:
        self.places: dict[bytes, tuple[int, int]] = {}
        self.waiting: list[bytes] = []
        self.automaton = SuffixAutomaton()

    def spans(self, place: tuple[int, int], words: bytes) -> list[tuple[int, int]]:
        """Spans of the passage that stand in an earlier one, relative to its start; then adds it."""
        first = self.places.setdefault(words, place)
        if first is not place:
            return [(0, len(words) // 4)] if first != place else []
        for earlier in self.waiting:
            self.automaton.add(np.frombuffer(earlier, "<u4").tolist())
        self.waiting = [words]
        spans: list[tuple[int, int]] = []
        if len(self.places) > 1:
            for i, length in enumerate(self.automaton.matched(np.frombuffer(words, "<u4").tolist()), 1):
                if length >= WINDOW:
                    start = i - length
                    if spans and start <= spans[-1][1]:
                        start = spans.pop()[0]
                    spans.append((start, i))
        return spans


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, current = Shard(), None
    for batch in batches:
        out = []
        for key, doc, start, words in zip(*(c.to_pylist() for c in batch.columns)):
            if key != current:
                shard, current = Shard(), key
            out += [(doc, start + a, start + b) for a, b in shard.spans((doc, start), words)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out), _SPANS)], schema=_SPANS)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start and end (in words) of passages of ``docs`` (doc_id, text) that stand earlier.

    Spans of a document may overlap.  Texts are compared as they are written, case included."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    starts = (
        docs.mapInArrow(_anchors(text_buckets(docs)), PACKED_DDL)
        .groupBy("bucket").applyInArrow(count_repeats, PACKED_DDL)
        .groupBy("slice").applyInArrow(_repeated_starts, "doc_id long, starts array<int>")
    )
    passages = docs.join(starts, "doc_id").mapInArrow(_passages, "shard long, doc_id long, start int, words binary")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return passages.repartition(partitions, "shard").sortWithinPartitions("shard", "doc_id", "start").mapInArrow(
        _match, "doc_id long, start int, end int")


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            kept = words
            if spans.is_valid:
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, np.minimum(spans.values.field(0).to_numpy(), len(words)), 1)
                np.add.at(edge, np.minimum(spans.values.field(1).to_numpy(), len(words)), -1)
                kept = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
            rows.append((doc, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _RESULT)], schema=_RESULT)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 of every row of ``docs`` (doc_id, text).

    A word goes when a window of 20 words around it also starts in a smaller doc_id or earlier in the
    same text; windows are judged on the input.  The digest is over the kept words joined by one space.
    A null text has no words, and texts under 20 words lose none.  Rows that repeat a doc_id count as
    one document.  Other columns are ignored."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").mapInArrow(
        _keep, "doc_id long, n_words long, n_removed long, kept_sha256 string")
