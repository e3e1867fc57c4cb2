"""Spark jobs against the plain-Python versions in ``tests.brute`` on real and odd tables."""

import os

import pandas as pd
import pytest

from simrec.plans import jobs
from tests import brute

DEPLOYED_ORDER = ("overview", "genres", "keywords")
STAGED_ORDER = ("genres", "keywords", "overview")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    raw = pd.read_parquet(os.path.join(folder, "movie_catalog.parquet"))
    cleaned = brute.clean(raw)
    corpus = brute.corpus(cleaned, 60000)
    texts = [brute.soup(r, DEPLOYED_ORDER) for _, r in corpus.iterrows()]
    ids = [int(i) for i in corpus["id"]]
    vocab, weights = brute.fit(ids, texts, 30000)
    return folder, cleaned, ids, texts, vocab, weights


def test_tags_and_soups(spark, case):
    folder, cleaned, *_ = case
    want = {int(r["id"]): brute.soup(r, STAGED_ORDER) for _, r in cleaned.iterrows()}
    got = {r.id: r.soup for r in jobs.make_soup_staged(spark, folder).collect()}
    assert got == want


def test_tokens(spark, case):
    folder, _, ids, texts, *_ = case
    got = {r.id: list(r.tokens) for r in jobs.tokenize(spark, folder).collect()}
    assert got == {i: brute.tokens(t) for i, t in zip(ids, texts)}


def test_vocabulary_and_weights(spark, case):
    folder, _, _, _, vocab, weights = case
    sv = jobs.vocabulary(spark, folder).toPandas().sort_values("term").reset_index(drop=True)
    assert list(sv.term) == list(vocab.term)
    assert list(sv.term_id) == list(vocab.term_id)
    assert list(sv.cf) == list(vocab.cf) and list(sv.df) == list(vocab.df)
    assert (sv.idf - vocab.idf).abs().max() < 1e-12
    got = {}
    for r in jobs.build_model_deployed(spark, folder).collect():
        got.setdefault(r.id, {})[r.term] = r.weight
    want = {i: w for i, w in weights.items() if w}
    assert set(got) == set(want)
    for i, w in want.items():
        assert set(got[i]) == set(w)
        assert max(abs(got[i][t] - w[t]) for t in w) < 1e-12


def test_all_neighbours(spark, case):
    folder, _, ids, _, _, weights = case
    got = jobs.all_neighbours(spark, folder).toPandas().sort_values(["query_id", "rank"])
    want = brute.neighbours(ids, weights, 10)
    m = got.merge(want, on=["query_id", "rank"], how="outer", suffixes=("", "_b"))
    assert len(got) == len(want)
    assert (m.id == m.id_b).all()
    assert ((m.score - m.score_b).abs() < 1e-9).all()


def test_soup_neighbours(spark, case):
    folder = case[0]
    soups = pd.read_parquet(os.path.join(folder, "movie_soups.parquet"))
    ids = [int(i) for i in soups["id"]]
    _, weights = brute.fit(ids, list(soups["soup"]), 50000)
    got = jobs.soup_neighbours(spark, folder).toPandas()
    want = brute.neighbours(ids, weights, 10)
    m = got.merge(want, on=["query_id", "rank"], how="outer", suffixes=("", "_b"))
    assert len(got) == len(want) and (m.id == m.id_b).all()


def test_near_duplicates(spark, case):
    folder, _, ids, _, _, weights = case
    import numpy as np

    order = sorted(i for i in ids if weights[i])
    S = np.round(brute.score_matrix(order, weights), 6)
    want = {(order[a], order[b]) for a in range(len(order)) for b in range(a + 1, len(order))
            if S[a, b] >= 0.99}
    got = {(r.id_a, r.id_b) for r in jobs.near_duplicate_pairs(spark, folder).collect()}
    assert got == want
    groups = jobs.near_duplicate_groups(spark, folder).collect()
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    for a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {x for p in want for x in p}
    assert {r.id: r.group_id for r in groups} == {x: find(x) for x in members}
