"""Word hashing straight from Arrow text buffers, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; in UTF-8 those bytes never occur inside another character.  Hashes are polynomial sums
modulo 2**64, so any run of words is hashed by subtracting two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = np.arange(256, dtype=np.uint8)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_LOWER_VALUES = BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal runs hash alike wherever they stand."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of runs of rows with about ``max_bytes`` of text.

    Row i of a slice is bytes[bounds[i]:bounds[i + 1]].  A null reads as an empty text, and a
    text longer than ``max_bytes`` gets a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    n = len(column)
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, raw[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each unit of ``bounds`` where its words begin.

    Words never cross a bound."""
    n = len(data)
    if n == 0:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty, np.zeros(len(bounds), dtype=np.int64)
    space = _SPACE[data]
    cut = np.empty(n + 1, dtype=bool)
    cut[0] = True
    cut[1:] = space
    cut[bounds] = True
    starts = np.flatnonzero(~space & cut[:n])
    cut[:n] = space
    cut[bounds] = True
    ends = np.flatnonzero(~space & cut[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """64-bit hash of each word; ``lower`` hashes A-Z as a-z."""
    return range_hashes((_LOWER_VALUES if lower else BYTE_VALUES)[data], starts, ends)


def windows(counts_at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and unit of every run of ``width`` words inside one unit."""
    sizes = np.maximum(np.diff(counts_at) - width + 1, 0)
    unit = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(unit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return counts_at[unit] + within, unit


def line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the lines of each text, with every line's text and its number there.

    Lines end at a line feed; an empty text has one empty line."""
    feeds = np.flatnonzero(data == 10) + 1
    owner = np.searchsorted(bounds, feeds - 1, side="right") - 1
    text = np.concatenate([np.arange(len(bounds) - 1), owner])
    start = np.concatenate([bounds[:-1], feeds])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    first = np.searchsorted(text, np.arange(len(bounds) - 1))
    return np.append(start, bounds[-1]), text, np.arange(len(text)) - first[text]
