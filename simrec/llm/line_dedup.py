"""Line deduplication: an exact set-similarity join over the lines of all documents.

A line is removed when an earlier line (smaller doc_id, or higher up in the same document) is similar:
the two have at least 75 % of their distinct words in common.  Words are ordered by rarity; a line
indexes the first ones, up to one more than a match may lack.  Two lines meeting at a word can share no
rarer one that both index, which with their lengths bounds their overlap.  Each line also has a bitmap
in which every word flips one bit; bitmaps of similar lines differ in few bits.  Only pairs that pass
both bounds have their words compared.

The distinct lines are numbered in their order, so that an index entry, of which a line has many, is a
few numbers wide.  Any order of the words gives the same matches, so only the most frequent ones are ranked.

Earlier lines are compared with the later ones of their group step by step, and a line that has found
a match is compared no further, so thousands of variants of one line don't become all their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from simrec.llm.repeats import similar_pairs, unit_shingles
from simrec.llm.storage import saved
from simrec.llm.words import line_bounds, mix, text_slices
from simrec.operators.ordering import running_total

PERCENT = 75
RANKED_WORDS = 1 << 18
COUNTED_WORDS = 1 << 19
#: Text hashed at a time; the arrays behind it take a hundred times as much.
SLICE_BYTES = 3 << 18
#: Earlier lines of a group that all others are compared with: in large groups at first only a few.
FEW_REFERENCES = 4
FIRST_REFERENCES = 256
_MAPS = ["map0", "map1", "map2"]
_LINES = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("n", pa.int32()), ("print1", pa.int64()),
                    ("print2", pa.int64()), *((m, pa.int64()) for m in _MAPS), ("tokens", pa.list_(pa.int32()))])
_LINES_DDL = ("doc_id long, part int, n int, print1 long, print2 long, map0 long, map1 long, map2 long, "
              "tokens array<int>")
#: Index entries that one task sorts at a time.
TASK_ENTRIES = 1 << 19
_WORDS_DDL = "id long, print1 long, print2 long, n int, tokens array<long>"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of a task's texts, counted slice by slice.

    Rare words are let go whenever there are more than ``COUNTED_WORDS``, so counts may fall short."""
    words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merged(most: int) -> tuple[np.ndarray, np.ndarray]:
        word, at = np.unique(np.concatenate([words, *(w for w, _ in waiting)]), return_inverse=True)
        n = np.bincount(at, np.concatenate([counts, *(c for _, c in waiting)]), len(word)).astype(np.int64)
        top = np.argsort(-n, kind="stable")[:most]
        return word[top], n[top]

    for batch in batches:
        for _, _, data, bounds in text_slices(batch.column(0), SLICE_BYTES):
            waiting.append(np.unique(unit_shingles(data, bounds, 1)[1], return_counts=True))
            if len(waiting) == 8:
                (words, counts), waiting = merged(COUNTED_WORDS), []
    words, counts = merged(RANKED_WORDS)
    often = counts > 1
    yield pa.RecordBatch.from_arrays([pa.array(words[often].astype(np.int64)), pa.array(counts[often])], names=["word", "n"])


def _ranked_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent words, and how often each was counted."""
    counts = docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(RANKED_WORDS).toArrow()
    word, n = counts["word"].to_numpy().astype(np.uint64), counts["n"].to_numpy()
    order = np.argsort(word)
    return word[order], n[order]


def _line_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text and number of every line, its number of distinct words and two prints of their set; then the words."""
    bounds, text, part = line_bounds(data, bounds)
    unit, token = unit_shingles(data, bounds, 1)
    n = np.bincount(unit, minlength=len(text))
    at = np.concatenate([[0], np.cumsum(n)])
    prints = []
    for salt in (1, 2):
        total = np.zeros(len(token) + 1, dtype=np.uint64)
        np.cumsum(mix(token + np.uint64(salt << 50)), out=total[1:])
        prints.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
    return text, part, n, *prints, unit, token


def _index(ranked) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count = ranked.value
        for batch in batches:
            for first, end, data, bounds in text_slices(batch.column(1), SLICE_BYTES):
                text, part, n, print1, print2, unit, token = _line_words(data, bounds)
                worded = np.flatnonzero(n)
                if not len(worded):
                    continue
                starts = np.cumsum(n) - n
                maps = []
                for i in range(len(_MAPS)):
                    bit = token % np.uint64(64 * len(_MAPS))
                    flips = np.where(bit >> np.uint64(6) == i, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0))
                    maps.append(np.bitwise_xor.reduceat(flips, starts[worded]).view(np.int64))
                often = np.zeros(len(token), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, token), len(known) - 1)
                    often = np.where(known[at] == token, count[at], 0)
                token = token[np.lexsort((token, often, unit))]
                lacking = n - -(-PERCENT * n // 100)
                keep = (np.arange(len(token)) - starts[unit] <= lacking[unit]) & (n[unit] > 2)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(unit[keep], minlength=len(n))[worded])])
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                 pa.array(token[keep].astype(np.uint32).view(np.int32)))
                ids = batch.column(0).slice(first, end - first).take(pa.array(text[worded]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(part[worded].astype(np.int32)), pa.array(n[worded].astype(np.int32)),
                     pa.array(print1[worded]), pa.array(print2[worded]), *map(pa.array, maps), lists], schema=_LINES)
        # The worker lives on while the executor joins and sorts, and would keep what it no longer uses.
        pa.default_memory_pool().release_unused()
    return index


def _chosen_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, prints and distinct words of the lines that stand beside each text, whose first line has
    the number in the last column."""
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column(0), SLICE_BYTES):
            text, part, n, print1, print2, unit, token = _line_words(data, bounds)
            begin = np.searchsorted(text, np.arange(end - first))
            parts = batch.column(1).slice(first, end - first).to_pylist()
            start = batch.column(2).slice(first, end - first).to_numpy()
            # Rows that repeat a doc_id may have fewer lines than the one a line was chosen from.
            stop = np.append(begin[1:], len(text))
            lines = np.array([begin[i] + p for i, chosen in enumerate(parts) for p in chosen
                              if begin[i] + p < stop[i]], dtype=np.int64)
            lines = lines[n[lines] > 0]
            stops = np.cumsum(n)
            words = [token[stops[i] - n[i]:stops[i]].astype(np.int64) for i in lines]
            yield pa.RecordBatch.from_arrays(
                [pa.array(start[text[lines]] + part[lines]), pa.array(print1[lines]), pa.array(print2[lines]),
                 pa.array(n[lines].astype(np.int32)), pa.array(words, pa.list_(pa.int64()))],
                names=["id", "print1", "print2", "n", "tokens"])


def _matches(docs: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """id of the later line of every pair whose words are similar enough."""
    chosen = pairs.select(F.explode(F.array("id", "earlier_id")).alias("id")).distinct().join(
        lines.select("id", "doc_id", "part"), "id").groupBy(F.col("doc_id").alias("chosen_id")).agg(
        F.collect_set("part").alias("parts"), F.first(F.col("id") - F.col("part")).alias("start"))
    sets = saved(docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id"))).select("text", "parts", "start")
                 .mapInArrow(_chosen_words, _WORDS_DDL).dropDuplicates(["id", "print1", "print2"])
                 .select("id", "n", "tokens"), "line-words")
    return saved(similar_pairs(pairs.select(F.col("id").alias("a"), F.col("earlier_id").alias("b")), sets, PERCENT)
                 .select(F.col("a").alias("id")).distinct(), "line-matches")


def _candidates(members: DataFrame, removed: DataFrame | None, low: int, high: int, tasks: int) -> DataFrame:
    """id, earlier_id of every line, other than those ``removed``, that may be similar to one of the members
    from place ``low`` + 1 to ``high`` of its groups."""
    ranked = members.repartition(tasks, "token").withColumn(
        "rank", F.row_number().over(Window.partitionBy("token").orderBy("id", "at")))
    earlier = ranked.where(F.col("rank").between(low + 1, high)).select(
        "token", *[F.col(c).alias(f"earlier_{c}") for c in ("id", "n", "at", "rank", *_MAPS)])
    later = ranked if removed is None else ranked.join(removed, "id", "left_anti")
    both = F.col("n") + F.col("earlier_n")
    most = F.least(F.col("n") - F.col("at"), F.col("earlier_n") - F.col("earlier_at"))
    differ = sum(F.bit_count(F.col(m).bitwiseXOR(F.col(f"earlier_{m}"))) for m in _MAPS)
    return saved(
        later.join(earlier, "token").where(
            (F.col("rank") > F.col("earlier_rank")) & (F.col("id") > F.col("earlier_id"))
            & ((100 + PERCENT) * most >= PERCENT * both) & ((100 + PERCENT) * differ <= (100 - PERCENT) * both))
        .select("id", "earlier_id").distinct(), "line-pairs")


def _later_matches(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """id of every one of the distinct ``lines`` that is similar to one with a smaller id."""
    compared = lines.where("n > 2")
    members = compared.select("id", "n", *_MAPS, F.posexplode("tokens").alias("at", "token"))
    entries = compared.agg(F.sum(F.size("tokens").cast("long"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-entries // TASK_ENTRIES))
    sizes = saved(members.groupBy("token").count().where(F.col("count") > FIRST_REFERENCES), "line-group-sizes")
    large = lambda size: members.join(sizes.where(F.col("count") > size).select("token"), "token", "left_semi")
    compare = lambda group, *rest: _matches(docs, lines, _candidates(group, *rest, tasks))
    removed, low, high = None, 0, FIRST_REFERENCES
    if not sizes.isEmpty():
        removed = compare(large(FIRST_REFERENCES), None, 0, FEW_REFERENCES)
    while True:
        found = compare(large(low) if low else members, removed, low, high)
        removed = found if removed is None else removed.unionByName(found)
        if sizes.where(F.col("count") > high).isEmpty():
            return removed.distinct()
        low, high = high, 8 * high


def _distinct_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """The first of all ``lines`` with the same words, numbered by doc_id and line in ``id``."""
    starts = running_total(lines.groupBy("doc_id").agg((F.max("part") + 1).alias("n_lines")), ["doc_id"], "n_lines",
                           "start").select(F.col("doc_id").alias("started_id"), "start")
    place = F.struct("doc_id", "part")
    first = lines.groupBy(key).agg(F.min(place).alias("place"))
    numbered = first.join(starts, F.col("place.doc_id").eqNullSafe(F.col("started_id"))).select(
        *key, "place", (F.col("start") + F.col("place.part")).alias("id"))
    return lines.withColumn("place", place).join(numbered, [*key, "place"]).dropDuplicates([*key, "place"]).drop("place")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line number (from 0) of every line of ``docs`` that an earlier line matches."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranked = docs.sparkSession.sparkContext.broadcast(_ranked_words(docs))
    lines = saved(docs.mapInArrow(_index(ranked), _LINES_DDL), "lines")
    key = ["print1", "print2", "n"]
    distinct = saved(_distinct_lines(lines, key), "distinct-lines")
    matched = _later_matches(docs, distinct).withColumn("matched", F.lit(True))
    first = distinct.select(*key, "id", F.struct("doc_id", "part").alias("place")).join(matched, "id", "left")
    return lines.select("doc_id", "part", *key).join(first, key).where(
        F.coalesce("matched", F.lit(False)) | (F.struct("doc_id", "part") > F.col("place"))).select("doc_id", "part")


@F.pandas_udf(StringType())
def _cut_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    kept = []
    for value, parts in zip(text, removed):
        if value is not None and parts is not None:
            drop = set(parts)
            value = "\n".join(x for i, x in enumerate(value.split("\n")) if i not in drop)
        kept.append(value)
    return pd.Series(kept, dtype=object)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that an earlier line matches, plus ``n_removed`` (long).

    Needs doc_id and text; other columns stay as they are, except that an earlier n_removed is
    replaced.  Lines end at a line feed.  Lines without words always stay, and so does the first
    of several matching lines.  Matches are judged on the input, not on what is left.  A null text
    stays null, and a text that loses every line becomes empty.  Rows that repeat a doc_id count as
    one document: a line number removed for one is removed for all."""
    removed = repeated_lines(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("part")).alias("removed")).select(F.col("doc_id").alias("removed_from"), "removed")
    joined = docs.join(removed, docs["doc_id"] == removed["removed_from"], "left")
    changed = F.coalesce(F.size(removed["removed"]), F.lit(0)).cast("long").alias("n_removed")
    text = _cut_lines(docs["text"], removed["removed"]).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns if c != "n_removed"], changed)
