"""Quality rules for documents: repetition, length and the perplexity of their characters.

The language model is a modified Kneser-Ney model of five characters of any script, counted and fitted
by Spark over every document, so it grows with the corpus.  A count is the number of documents that have
an n-gram, less one: a document is judged by what the others hold, and can't vouch for itself.

Every n-gram of the corpus gets its bits once.  They are stored as sorted arrays in files of bounded
size, which Spark hands to the executors; a task has a few of them in memory at a time.

A document is rejected when its perplexity lies outside the band of its language: far above it the
text is noise, far below it is filler.  The band is wider for short texts.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.llm.pieces import forget_pieces
from simrec.llm.storage import saved
from simrec.llm.words import (
    BYTE_VALUES, line_bounds, range_hashes, text_slices, windows, word_hashes, word_spans,
)

ORDER = 5
BITS = 12
LEAST_WORDS = 10
REPEAT_PERCENT = 20
#: Half-width of a band in bits per character: so many quartile ranges of the language, plus
#: CHANCE / sqrt(characters), as the mean of a short text strays further.  Chosen on the labelled documents
#: with even ids of a 10,000-document sample; of those with odd ids that pass the other rules, the band
#: rejects 152 of 166 labelled bad and 8 of 1,702 labelled good.
BAND_RANGES = 0.75
CHANCE = 3.25
SYMBOLS = b"#*$%&|<>"
#: Characters of one long text looked at together.
RUN = 1 << 20
#: Text looked at together; workers keep much of what the arrays behind it take, which later jobs then lack.
SLICE_BYTES = 3 << 18
#: N-grams in one file of the model, and files that a worker keeps in memory.
FILE_GRAMS = 1 << 21
KEPT_FILES = 4
#: N-grams that a counting task gathers before it passes them on.
GATHERED_GRAMS = 1 << 21
_PAD = " " * (ORDER - 1)

_SCORES = pa.struct([(c, pa.int64()) for c in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("bits", pa.float64())])
_SCORES_DDL = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, "
               "n_repeat_words: long, bits: double>")


def _folded(char: str) -> int:
    """A character without case, as the lower bits of its code point; all digits and all spaces are alike."""
    return ord(" " if char.isspace() else "0" if char.isdigit() else char.lower()[0]) % (1 << BITS)


_FOLDED = np.array([_folded(chr(i)) for i in range(1 << 16)], dtype=np.uint64)


def packed_grams(texts: list[str], before: str = _PAD) -> tuple[np.ndarray, np.ndarray]:
    """The five-gram ending at each character of each text, and where each text's begin.

    ``before`` stands before the first text's first character, spaces before those of the others."""
    points = np.frombuffer((before + _PAD.join(texts)).encode("utf-32-le", "replace"), "<u4")
    kinds = _FOLDED[points & 0xFFFF]
    grams = kinds[ORDER - 1:].copy()
    for back in range(1, ORDER):
        grams |= kinds[ORDER - 1 - back:len(kinds) - back] << np.uint64(BITS * back)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
    keep = np.ones(len(grams), dtype=bool)
    for gap in range(ORDER - 1):
        keep[(starts[1:] - 1 - gap)] = False
    return grams[keep], np.concatenate([[0], np.cumsum(sizes)])


def _runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``packed_grams`` of ``texts``; a single long text comes in runs."""
    if len(texts) > 1 or len(texts[0]) <= RUN:
        yield packed_grams(texts)
    else:
        for at in range(0, len(texts[0]), RUN):
            yield packed_grams([texts[0][at:at + RUN]], texts[0][at - ORDER + 1:at] if at else _PAD)


def distinct(grams: np.ndarray) -> np.ndarray:
    """The sorted different values of ``grams``; sorting takes a tenth of the time of ``np.unique``, which hashes."""
    grams = np.sort(grams)
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)]]


def _holders(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams of ``texts`` and how many of the texts have each."""
    if len(texts) == 1:
        grams = distinct(np.concatenate([distinct(g) for g, _ in _runs(texts)]))
        return grams, np.ones(len(grams), np.int64)
    grams, at = packed_grams(texts)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(at))[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    first = np.flatnonzero(new)
    new[1:] |= owner[1:] != owner[:-1]
    return grams[first], np.add.reduceat(new, first, dtype=np.int64) if len(first) else np.empty(0, np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams and how many of a task's texts have them, in one or more rows each."""
    # A worker that encoded texts before still holds them, and counting needs the memory.
    forget_pieces()
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def rows() -> Iterator[pa.RecordBatch]:
        grams, counts = parts.pop()
        for at in range(0, len(grams), 1 << 17):
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[at:at + (1 << 17)].astype(np.int64)), pa.array(counts[at:at + (1 << 17)])],
                names=["gram", "n"])

    for batch in batches:
        for first, end, *_ in text_slices(batch.column(0), SLICE_BYTES):
            parts.append(_holders([t or "" for t in batch.column(0)[first:end].to_pylist()]))
            if len(parts) > 8:
                parts = [_merged(parts)]
                if len(parts[0][0]) > GATHERED_GRAMS:
                    yield from rows()
    if parts:
        parts = [_merged(parts)]
        yield from rows()


def _discounts(level: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off counts of one, two and more."""
    found = {r["others"]: r["count"] for r in level.where("others BETWEEN 1 AND 4").groupBy("others").count().collect()}
    seen = [max(found.get(k, 0), 1) for k in range(1, 5)]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.05), k - 0.05) for k in range(1, 4)]


def _lower(gram: str, order: int) -> Column:
    """The last ``order`` characters of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << BITS * order) - 1))


def train_model(docs: DataFrame) -> DataFrame:
    """gram and chance: every five-gram of the texts of ``docs``, and how likely its last character is
    after those before it, by what other documents hold.

    Interpolated modified Kneser-Ney: lower orders count the distinct characters before an n-gram,
    again less one."""
    levels = [saved(docs.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(
        (F.sum("n") - 1).alias("others")), "grams")]
    for order in range(ORDER - 1, 0, -1):
        levels.append(saved(levels[-1].groupBy(_lower("gram", order).alias("gram")).agg(
            (F.count("*") - 1).alias("others")), "grams"))
    chances = None
    for order, level in enumerate(reversed(levels), 1):
        one, two, more = _discounts(level)
        off = F.expr(f"CASE others WHEN 0 THEN 0D WHEN 1 THEN {one}D WHEN 2 THEN {two}D ELSE {more}D END")
        contexts = level.where("others > 0").groupBy(F.shiftright("gram", BITS).alias("context")).agg(
            F.sum("others").alias("total"), F.sum(off).alias("spare"))
        known = level.join(contexts, F.shiftright("gram", BITS) == F.col("context"), "left")
        if chances is None:
            known = known.withColumn("lower", F.lit(1 / (1 << BITS)))
        else:
            known = known.join(chances.select(F.col("gram").alias("end"), F.col("chance").alias("lower")),
                               _lower("gram", order - 1) == F.col("end"))
        own = F.coalesce((F.col("others") - off) / F.col("total"), F.lit(0.0))
        chances = known.select("gram", (own + F.coalesce(F.expr("spare / total"), F.lit(1.0)) * F.col("lower")).alias("chance"))
    return chances


def _model_files(model: DataFrame) -> list[str]:
    """Names of the model's files on the executors: sorted n-grams and their bits, one range a file."""
    bits = saved(model.select("gram", (-F.log2("chance")).cast("float").alias("bits")), "gram-bits")
    ranges = saved(bits.repartitionByRange(-(-bits.count() // FILE_GRAMS) or 1, "gram").sortWithinPartitions("gram"),
                   "gram-ranges")
    paths = sorted(ranges.inputFiles())
    for path in paths:
        ranges.sparkSession.sparkContext.addFile(path)
    return [os.path.basename(path) for path in paths]


@functools.lru_cache(KEPT_FILES)
def _range(name: str) -> tuple[np.ndarray, np.ndarray]:
    table = pq.read_table(SparkFiles.get(name))
    return table["gram"].to_numpy().astype(np.uint64), table["bits"].to_numpy()


def _bits(files: list[str], grams: np.ndarray) -> np.ndarray:
    """Bits of the last character of each of the sorted ``grams``."""
    out = np.full(len(grams), BITS, dtype=np.float32)
    for name in files:
        known, bits = _range(name)
        if len(known):
            low, high = np.searchsorted(grams, known[0]), np.searchsorted(grams, known[-1], side="right")
            at = np.searchsorted(known, grams[low:high])
            out[low:high] = np.where(known[at] == grams[low:high], bits[at], BITS)
    return out


def _repeats(unit: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: how many equal ones its unit has, and whether an earlier one is equal."""
    order = np.lexsort((value, unit))
    new = np.ones(len(unit), dtype=bool)
    new[1:] = (unit[order][1:] != unit[order][:-1]) | (value[order][1:] != value[order][:-1])
    run = np.flatnonzero(new)
    size = np.diff(np.append(run, len(unit)))
    count, later = np.empty(len(unit), np.int64), np.empty(len(unit), bool)
    count[order], later[order] = np.repeat(size, size), ~new
    return count, later


def rule_counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    n = len(bounds) - 1
    starts, ends, at = word_spans(data, bounds)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(points[ends] - points[starts])])
    symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))])
    lines, text, _ = line_bounds(data, bounds)
    stop = lines[1:].copy()
    stop[(stop > lines[:-1]) & (data[np.maximum(stop, 1) - 1] == 10 if len(data) else False)] -= 1
    worded = np.flatnonzero(np.diff(np.searchsorted(starts, lines)) > 0)
    _, later = _repeats(text[worded], range_hashes(BYTE_VALUES[data], lines[worded], stop[worded]))
    first, unit = windows(at, 5)
    words = word_hashes(data, starts, ends)
    count, _ = _repeats(unit, range_hashes(words, first, first + 5))
    cover = np.zeros(len(starts) + 6, dtype=np.int64)
    np.add.at(cover, first[count > 1], 1)
    np.add.at(cover, first[count > 1] + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(starts)] > 0)])
    return [np.diff(at), np.diff(chars[at]), np.diff(symbols[bounds]),
            np.bincount(text[worded][later], minlength=n), np.diff(covered[at])]


def _scores(files: list[str]) -> Column:
    """Rule counts and bits per character of the column ``text``, by the model in ``files``.

    A character that repeats the one before it hardly costs bits; it isn't counted, so that rows of
    symbols don't hide what is around them."""
    @F.arrow_udf(_SCORES_DDL)
    def score(column: pa.Array) -> pa.Array:
        out = [np.empty(0)] * 6
        parts: list[list[np.ndarray]] = []
        texts = lambda first, end: [t or "" for t in column[first:end].to_pylist()]
        known = np.empty(0, np.uint64)
        for first, end, *_ in text_slices(column, SLICE_BYTES):
            known = distinct(np.concatenate([known, *(distinct(g) for g, _ in _runs(texts(first, end)))]))
        bits = _bits(files, known)
        for first, end, data, bounds in text_slices(column, SLICE_BYTES):
            total = np.zeros(end - first)
            size = np.zeros(end - first, np.int64)
            for grams, at in _runs(texts(first, end)):
                new = ((grams ^ (grams >> np.uint64(BITS))) & np.uint64((1 << BITS) - 1)) != 0
                sums = np.concatenate([[0.0], np.cumsum(bits[np.searchsorted(known, grams)] * new, dtype=np.float64)])
                total += np.diff(sums[at])
                size += np.diff(np.concatenate([[0], np.cumsum(new)])[at])
            parts.append([*rule_counts(data, bounds), total / np.maximum(size, 1)])
        if parts:
            out = [np.concatenate(c) for c in zip(*parts)]
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(out, _SCORES)], fields=list(_SCORES))
    return score("text")


BASE_FAILED = f"(n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {REPEAT_PERCENT} * n_words)"


def _bands(scored: DataFrame) -> DataFrame:
    """band_of (language), middle and half: the bits per character of every language and how far long texts may stray.

    A language is judged by its own documents only, however few they are."""
    quartiles = F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000)
    return scored.where(f"NOT {BASE_FAILED}").groupBy(F.col("lang").alias("band_of")).agg(quartiles.alias("q")).select(
        "band_of", F.col("q")[1].alias("middle"), (BAND_RANGES * (F.col("q")[2] - F.col("q")[0])).alias("half"))


def _judged(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """``scored`` with ``kept``; a language without a band has no document that passes the other rules."""
    inside = F.abs(F.col("bits") - F.col("middle")) <= F.col("half") + CHANCE / F.sqrt(F.col("word_chars") + F.col("n_words"))
    kept = F.expr(f"NOT {BASE_FAILED}") & F.coalesce(inside, F.lit(False))
    return scored.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("band_of")), "left").withColumn("kept", kept)


def judge_documents(docs: DataFrame) -> tuple[DataFrame, Column, DataFrame]:
    """Scores of ``docs`` (doc_id, text, lang), the score expression and the bands of the languages."""
    score = _scores(_model_files(train_model(docs)))
    scored = saved(docs.select("doc_id", "lang", score.alias("s")).select("doc_id", "lang", "s.*"), "quality")
    return scored, score, saved(_bands(scored), "quality-bands")


def quality_report(docs: DataFrame) -> DataFrame:
    """Rule counts and verdict of every row of ``docs`` (doc_id, text, lang).

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and bits
    (per character).  A null text counts as empty and fails; a null language is a language of its own.
    Rows that repeat a doc_id are judged separately.  Other columns are ignored."""
    scored, _, bands = judge_documents(docs)
    return _judged(scored, bands).select(
        "doc_id", *[f.name for f in _SCORES][:5], F.expr(BASE_FAILED).alias("base_failed"), "kept", "bits")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    _, score, bands = judge_documents(docs)
    judged = docs.select(F.struct(*docs.columns).alias("row"), "lang", score.alias("s")).select("row", "lang", "s.*")
    return _judged(judged, bands).where("kept").select("row.*")
