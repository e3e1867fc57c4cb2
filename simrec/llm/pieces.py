"""Token ids of texts, encoding each distinct white-space-delimited piece once.

The split patterns of the supported tokenizers never join characters across white space (a word may
take one space before it), so a text's ids are those of its pieces in order.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import regex

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SPACE_RUN = re.compile(f" [{_SPACE}]")
#: The split patterns that the tokenizer files name.
SPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
KEPT_PIECES = 1_000_000
KEPT_WORDS = 300_000


class _Known(dict):
    """Piece to ids, computed on first use."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids


class PieceEncoder:
    """Encodes texts by pieces: ``split`` cuts a text, ``encode`` gives a piece's ids.

    Ids are little-endian unsigned 32-bit integers.  At most about ``kept`` pieces are remembered;
    beyond that the later half is forgotten, as frequent pieces turn up early."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[str], bytes],
                 kept: int = KEPT_PIECES):
        self.split, self.kept, self.known = split, kept, _Known(encode)

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            if len(self.known) > self.kept:
                half = dict(islice(self.known.items(), self.kept // 2))
                self.known = _Known(self.known.encode)
                self.known.update(half)
            yield b"".join(map(self.known.__getitem__, self.split(text))) if text else b""


def spaced_pieces(text: str) -> list[str]:
    """Pieces for tokenizers whose words keep the space before them.

    Where no white space follows a space, cutting before every space gives the same tokens faster."""
    if _SPACE_RUN.search(text) or "\0" in text:
        return _SPACED_PIECES.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def bare_pieces(text: str) -> list[str]:
    """Pieces for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


def by_words(encode_word: Callable[[str], bytes], pattern: str, before: str = " ") -> Callable[[str], bytes]:
    """Encodes pieces by the words that a split pattern finds, each distinct word once.

    ``before`` is what a word may take from the white space before it."""
    words, known = regex.compile(pattern), _Known(encode_word)

    def encode(piece: str) -> bytes:
        if len(known) > KEPT_WORDS:
            known.clear()
        # Most pieces are one word of plain letters, which needs no pattern.
        if piece.isascii() and piece.removeprefix(before).isalpha():
            return known[piece]
        return b"".join(map(known.__getitem__, words.findall(piece)))

    return encode


def byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _library_encoder(path: str, split: Callable[[str], list[str]], pattern: str,
                     normalized: bool) -> PieceEncoder:
    """Encoder by the model of a ``tokenizers`` file, without its special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, written = tokenizer.model, byte_characters()

    def encode_word(word: str) -> bytes:
        if not word.isascii():
            word = word.encode("utf-8", "replace").decode("latin-1")
        tokens = model.tokenize(word.translate(written))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    if not normalized:
        return PieceEncoder(split, by_words(encode_word, pattern))
    by_word = by_words(encode_word, pattern, "")

    def encode(piece: str) -> bytes:
        return by_word(piece.lower() if piece.isascii() else tokenizer.normalizer.normalize_str(piece))

    return PieceEncoder(split, encode)


@functools.cache
def word_encoder(folder: str) -> PieceEncoder:
    """Lower-casing tokenizer that drops white space (word_bpe_49k.json); one per process."""
    return _library_encoder(os.path.join(folder, "word_bpe_49k.json"), bare_pieces, BARE_WORDS, True)


@functools.cache
def byte_encoder(folder: str) -> PieceEncoder:
    """Byte-level tokenizer (byte_bpe_50k.json); one per process."""
    return _library_encoder(os.path.join(folder, "byte_bpe_50k.json"), spaced_pieces, SPACED_WORDS, False)


def forget_pieces() -> None:
    """Free what this process remembers of the texts it encoded; tokenizers are read again when needed."""
    word_encoder.cache_clear()
    byte_encoder.cache_clear()
