"""Fill-in-the-middle texts: a document is cut in three, and its middle is moved to the end.

A model trained on such texts learns to write what belongs between two given parts.  Documents travel as
pieces of bounded length, never as a whole rearranged text: each piece is keyed by its document and its
place in the output, the pieces are partitioned by document and sorted by place, and whoever reads them
(a writer of training files, or the digests here) streams through them.  Sorting them once more, by the
place that their markers give them, restores the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Percentage of documents that stay as they are, and of the others whose suffix comes first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
PIECE_CHARS = 1 << 15
#: Where the text after each marker stands in the document; a plain text has no marker.
_SOURCE_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

_PIECES = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                     ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("place", pa.int64()), ("piece", pa.string())])
_PIECES_DDL = ("row long, doc_id long, n long, form string, prefix_chars long, middle_chars long, "
               "place long, piece string")
_SIDES_DDL = _PIECES_DDL + ", part int, output_sha256 string"
_REPORT = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]


def _cuts(doc_id: int | None, text: str) -> tuple[str, int, int]:
    """Form of a document's output and the bounds of its middle, drawn from its doc_id."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, first = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in MARKERS):
        return "plain", 0, len(text)
    return "spm" if first % 100 < SUFFIX_FIRST_PERCENT else "psm", low, high


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of every document's output, markers being pieces of their own."""
    for batch in batches:
        out: list[tuple] = []
        size = 0
        for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            form, low, high = _cuts(doc_id, text)
            parts = {PREFIX: (0, low), SUFFIX: (high, len(text)), MIDDLE: (low, high)}
            order = {"plain": [], "psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}[form]
            pieces = []
            for marker in order or [None]:
                start, end = parts.get(marker, (0, len(text)))
                pieces += [marker] if marker else []
                pieces += [text[i:min(i + PIECE_CHARS, end)] for i in range(start, end, PIECE_CHARS)]
            about = (row, doc_id, len(text), form, *((None, None) if form == "plain" else (low, high - low)))
            out += [(*about, place, piece) for place, piece in enumerate(pieces or [""])]
            size += len(text)
            if size > 1 << 22:
                yield _batch(out, _PIECES)
                out, size = [], 0
        yield _batch(out, _PIECES)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def rearranged_pieces(docs: DataFrame) -> DataFrame:
    """The outputs of all documents (doc_id, text), as pieces in the order in which they are to be read.

    row (one number per document row), doc_id, n (code points of the text), form, prefix_chars and
    middle_chars (null if plain), place and piece.  A document's pieces lie in one partition, sorted by
    place; joined, they are its output:

    * plain: the text itself, for one document in ten, empty texts and texts that hold a marker;
    * psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    * spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for a fifth of the others.

    Form and cuts depend on doc_id and length alone.  A null text counts as empty and a null doc_id as a
    value of its own.  Rows that repeat a doc_id are cut separately.  Other columns are ignored."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.mapInArrow(_cut, _PIECES_DDL).repartition(partitions, "row").sortWithinPartitions("row", "place")


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with the part of the document that the last marker announced, and after a document's last
    piece a row with the digest of its output."""
    schema = _PIECES.append(pa.field("part", pa.int32())).append(pa.field("output_sha256", pa.string()))
    about, digest, part = None, hashlib.sha256(), 0
    for batch in batches:
        out = []
        for *key, place, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if about is None or key[0] != about[0]:
                if about is not None:
                    out.append((*about, -1, None, -1, digest.hexdigest()))
                about, digest, part = key, hashlib.sha256(), 0
            digest.update(piece.encode())
            if key[3] != "plain" and piece in _SOURCE_PART:
                part = _SOURCE_PART[piece]
            else:
                out.append((*key, place, piece, part, None))
        yield _batch(out, schema)
    if about is not None:
        yield _batch([(*about, -1, None, -1, digest.hexdigest())], schema)


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*(_PIECES.field(c) for c in _REPORT[:-1]), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    about, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for part, piece, *key in zip(*(batch.column(c).to_pylist() for c in ("part", "piece", *_REPORT))):
            if part < 0:
                if about is not None:
                    out.append((*about, digest.hexdigest()))
                about, digest = key, hashlib.sha256()
            else:
                digest.update(piece.encode())
        yield _batch(out, schema)
    if about is not None:
        yield _batch([(*about, digest.hexdigest())], schema)


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and two digests for every row of ``docs``.

    output_sha256 is taken of the rearranged text and restored_sha256 of the text rebuilt from that output
    and its form.  Both stream through the pieces of ``rearranged_pieces``, which are shuffled once."""
    sides = rearranged_pieces(docs).mapInArrow(_digest_output, _SIDES_DDL)
    return sides.sortWithinPartitions("row", "part", "place").mapInArrow(
        _digest_restored, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                          "output_sha256 string, restored_sha256 string")
