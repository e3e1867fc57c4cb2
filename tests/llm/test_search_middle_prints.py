"""Lexical search, fill-in-the-middle texts and fingerprints against plain-Python versions."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from simrec.llm import fill_middle, fingerprints, lexical_search
from simrec.llm.fill_middle import fill_in_middle_report, rearranged_pieces
from simrec.llm.fingerprints import GRAM, WINDOW, fingerprint_stability, winnow, with_fingerprints
from simrec.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string, rank int, place string, key string"


def texts():
    """Texts made up for the test, with copies, markers, other scripts and odd ones."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "délta", "été", "42", "x1", "Ж", "中文", "eta-theta", "it's", "😀"]
    drawn = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 120))) for _ in range(60)]
    return [*drawn, drawn[0], drawn[0], None, "", "  \n", "x", "keeps a <M> marker", "É" * 19, "ab" * 5000, "nothing else"]


@pytest.fixture(scope="module")
def rows():
    return [(7 * i - 30, t) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", 1, "own", "own") for i, t in rows], SCHEMA).repartition(5)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranking(rows, items, top=10):
    """item_id, rank, doc_id, score as defined, one document after another."""
    tf = {i: collections.Counter(terms(t)) for i, t in rows}
    size = {i: sum(c.values()) for i, c in tf.items()}
    n_docs, total = sum(n > 0 for n in size.values()), sum(size.values())
    df = collections.Counter(t for c in tf.values() for t in c)
    out = []
    for item, text in items:
        scores = {}
        for doc, counts in tf.items():
            m = 25 + 75 * size[doc] * n_docs // max(total, 1)
            scores[doc] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                              * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(best)]
    return out


ITEMS = [(1, "alpha BETA beta"), (2, "été 中文 unknown"), (3, None), (4, "..."), (5, "Ж 42 it's 😀 eta"), (6, "nothing"), (7, "unknown")]


@pytest.mark.parametrize("block_terms, cells", [(1 << 20, 1 << 22), (4, 50)])
def test_best_documents(spark, rows, docs, monkeypatch, block_terms, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    items = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id long, text string")
    got = best_documents(docs, items, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == ranking(rows, ITEMS)


def test_search_without_documents_or_items_and_with_null_ids(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    few = spark.createDataFrame([(None, "beta"), (2**60 + 1, "beta"), (5, "beta x")], "doc_id long, text string")
    got = best_documents(few, items.where("item_id = 1")).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [None, 2**60 + 1, 5]


def fill(doc_id, text):
    """Form, cuts and output as defined, on the whole text."""
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if text == "" or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b, c = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return "spm", low, high - low, f"<S>{c}<P>{a}<M>{b}"
    return "psm", low, high - low, f"<P>{a}<S>{c}<M>{b}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("piece", [7, 1 << 15])
def test_fill_in_middle(rows, docs, monkeypatch, piece):
    monkeypatch.setattr(fill_middle, "PIECE_CHARS", piece)
    want = {}
    for i, text in rows:
        form, low, middle, output = fill(i, text)
        want[i] = (len(text or ""), form, low, middle, sha(output), sha(text or ""))
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}
    assert {r[0]: tuple(r)[1:] for r in fill_in_middle_report(docs).collect()} == want
    outputs = collections.defaultdict(str)
    for r in rearranged_pieces(docs).collect():
        outputs[r.doc_id] += r.piece
    assert dict(outputs) == {i: fill(i, t)[3] for i, t in rows}


def test_fill_in_middle_of_repeated_null_and_no_rows(spark, docs):
    same = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, "other text")], "doc_id long, text string")
    got = fill_in_middle_report(same).collect()
    assert sorted(r.restored_sha256 for r in got) == sorted(map(sha, ["some text", "some text", "other text"]))
    assert fill_in_middle_report(docs.limit(0)).count() == 0


def selected(text):
    """Winnowing window by window; the hashes are those of ``winnow`` on single grams."""
    grams = [text[i:i + GRAM] for i in range(max(len(text) - GRAM, 0) + 1)] if text else []
    hashes = [int(winnow(g)[0][0]) for g in grams]
    found = set()
    for i in range(max(len(hashes) - WINDOW, 0) + 1 if hashes else 0):
        window = hashes[i:i + WINDOW]
        least = min(window)
        found.add((i + max(j for j, h in enumerate(window) if h == least), least))
    return sorted(found)


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_winnowing_selects_the_rightmost_least_hash_of_every_window(monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    for text in [t or "" for t in texts()]:
        text = text[:700]
        assert [(int(p), int(h)) for h, p in zip(*winnow(text))] == selected(text)


def test_texts_with_a_common_passage_share_a_hash():
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        passage = draw(GRAM + WINDOW - 1)
        one, other = (draw(rng.randrange(200)) + passage + draw(rng.randrange(200)) for _ in range(2))
        assert set(winnow(one)[0]) & set(winnow(other)[0])


def test_fingerprint_stability(rows, docs):
    got = {r.doc_id: r for r in fingerprint_stability(docs).collect()}
    assert len(got) == len(rows)
    share = lambda a, b: 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0
    hashes = lambda text: set(winnow(text or "")[0].tolist())
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        m = len(text) // 4
        edited = text[:len(text) - m] + following[:m]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert r.near_edited == pytest.approx(share(hashes(text), hashes(edited)))
        assert r.near_next == pytest.approx(share(hashes(text), hashes(following)))
        assert r.fingerprint == ",".join(f"{p}:{h:08x}" for p, h in selected(text))
        assert r.edited_fingerprint == ",".join(f"{p}:{h:08x}" for p, h in selected(edited))


def test_fingerprints_of_odd_tables(spark, docs):
    assert fingerprint_stability(docs.limit(0)).count() == 0
    one = spark.createDataFrame([(None, "a single text")], "doc_id long, text string")
    assert [(r.doc_id, r.near_next) for r in fingerprint_stability(one).collect()] == [(None, 1.0)]
    same = spark.createDataFrame([(4, "b" * 30), (4, "a" * 30), (4, "b" * 30), (2**60 + 1, None)], "doc_id long, text string")
    got = fingerprint_stability(same).orderBy("doc_id", "edited_sha256").collect()
    edits = ["a" * 23 + "b" * 7, "b" * 30, "b" * 23]
    assert [(r.doc_id, r.edited_sha256) for r in got] == [*sorted((4, sha(e)) for e in edits), (2**60 + 1, sha(""))]
    kept = with_fingerprints(docs)
    assert kept.columns == [*docs.columns, "fingerprint"]
    for r in kept.collect():
        assert [tuple(x) for x in r.fingerprint] == [(int(p), int(h)) for h, p in zip(*winnow(r.text or ""))]
        assert np.all(np.diff([x.position for x in r.fingerprint]) > 0)
