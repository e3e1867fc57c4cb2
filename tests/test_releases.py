"""Jobs around a model release against plain-Python versions on the smallest tables."""

import os
from collections import Counter
from types import SimpleNamespace

import pandas as pd
import pytest

from simrec.plans import jobs, releases
from tests import brute

ORDER = ("overview", "genres", "keywords")


def _model(folder, catalog):
    cleaned = brute.clean(pd.read_parquet(os.path.join(folder, f"{catalog}.parquet")))
    rows = brute.corpus(cleaned, 60000)
    soups = {int(r["id"]): brute.soup(r, ORDER) for _, r in rows.iterrows()}
    vocab, weights = brute.fit(list(soups), list(soups.values()), 30000)
    seeds = {}
    for r in rows.itertuples():
        seeds.setdefault(r.title, int(r.id))
    near = {q: [(int(r.id), r.score) for r in g.sort_values("rank").itertuples()]
            for q, g in brute.neighbours(list(soups), weights, 10).groupby("query_id")}
    return SimpleNamespace(cleaned=cleaned, titles={int(r.id): r.title for r in rows.itertuples()}, soups=soups,
                           idf=dict(zip(vocab.term, vocab.idf)), weights=weights, seeds=seeds, near=near)


@pytest.fixture(scope="module")
def old(tiny):
    return _model(tiny, "earlier_catalog")


@pytest.fixture(scope="module")
def new(tiny):
    return _model(tiny, "movie_catalog")


@pytest.fixture(scope="module")
def requests(tiny):
    log = pd.read_parquet(os.path.join(tiny, "title_requests.parquet"))
    return log.sort_values("received_at").drop_duplicates("request_id")


def _vector(text, idf):
    counts = Counter(t for t in brute.tokens(text) if t in idf)
    raw = {t: n * idf[t] for t, n in counts.items()}
    length = sum(x * x for x in raw.values()) ** 0.5
    return {t: x / length for t, x in raw.items()}


def _nearest(vector, weights, k=10):
    scores = [(-round(sum(x * w.get(t, 0.0) for t, x in vector.items()), 6), i) for i, w in weights.items()]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def _grouped(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        out.setdefault(r[key], []).append((r["id"], pytest.approx(r["score"], abs=1.1e-6)))
    return out


def test_stale_model_check(spark, tiny, old, new):
    want = {}
    for i in old.soups.keys() | new.soups.keys():
        if i not in old.soups:
            want[i] = ("new", None, new.titles[i], None, None)
        elif i not in new.soups:
            want[i] = ("dropped", old.titles[i], None, None, None)
        else:
            flags = old.titles[i] != new.titles[i], old.soups[i] != new.soups[i]
            if any(flags):
                want[i] = ("changed", old.titles[i], new.titles[i], *flags)
    assert {r[0]: tuple(r[1:]) for r in releases.stale_model_check(spark, tiny).collect()} == want
    assert {x[0] for x in want.values()} == {"new", "dropped", "changed"}


def test_requests_are_answered_by_the_model_live_on_arrival(spark, tiny, old, new, requests):
    since = pd.Timestamp("2026-06-16")
    want = set()
    for r in requests.itertuples():
        name, model = ("new", new) if r.received_at.tz_localize(None) >= since else ("old", old)
        if r.title and r.title in model.seeds:
            want |= {(r.request_id, name, k, model.titles[i])
                     for k, (i, _) in enumerate(model.near[model.seeds[r.title]][:3], 1)}
    got = releases.serve_across_deploys(spark, tiny, top_n=3).collect()
    assert {(r.request_id, r.model, r["rank"], r.title) for r in got} == want
    assert len(got) == len(want)


def test_compare_model_answers(spark, tiny, old, new, requests):
    want = set()
    for title, n in requests.title.value_counts().items():
        a, b = old.seeds.get(title), new.seeds.get(title)
        if title and (a is not None or b is not None):
            x, y = ([i for i, _ in m.near[s]] if s is not None else [] for m, s in ((old, a), (new, b)))
            want.add((title, n, a, b, len(x), len(y), len(set(x) & set(y))))
    assert {tuple(r) for r in releases.compare_model_answers(spark, tiny).collect()} == want


def test_fold_in_new_movies(spark, tiny, old, new):
    got = _grouped(releases.fold_in_new_movies(spark, tiny).collect(), "query_id")
    added = new.cleaned[~new.cleaned.id.isin(old.cleaned.id)]
    assert got == {int(r["id"]): _nearest(_vector(brute.soup(r, ORDER), old.idf), old.weights)
                   for _, r in added.iterrows()}


def test_search_by_text(spark, tiny, new, requests):
    want = {}
    for title in set(requests.title.dropna()) - {""} - set(new.titles.values()):
        found = [x for x in _nearest(_vector(title, new.idf), new.weights) if x[1] > 0]
        if found:
            want[title] = found
    assert want and _grouped(jobs.search_by_text(spark, tiny).collect(), "query") == want


def test_suggest_genres(spark, tiny, new):
    genres = {int(r.id): set(brute.tags(r.genres)) for r in new.cleaned.itertuples()}
    tagged = {i: w for i, w in new.weights.items() if genres[i]}
    want = {}
    for seed, vector in new.weights.items():
        if genres[seed] or not vector:
            continue
        voters = [(i, s) for i, s in _nearest(vector, tagged) if s > 0]
        votes = Counter()
        for i, score in voters:
            for genre in genres[i]:
                votes[genre] += score / sum(s for _, s in voters)
        want |= {(seed, genre): support for genre, support in votes.items()}
    got = {(r.id, r.genre): r.support for r in jobs.suggest_genres(spark, tiny).collect()}
    assert got == pytest.approx(want, abs=2e-6)
