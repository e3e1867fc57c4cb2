"""Report and serving jobs against plain-Python versions on the smallest tables."""

import math
import os

import pandas as pd
import pytest

from simrec.config import ENGLISH_STOP_WORDS
from simrec.plans import jobs
from tests import brute

ORDER = ("overview", "genres", "keywords")
POSTER = "https://image.tmdb.org/t/p/w500"
LINK = "https://www.themoviedb.org/movie/"


@pytest.fixture(scope="module")
def ref(data_root):
    folder = os.path.join(data_root, "sf0.001")
    cleaned = brute.clean(pd.read_parquet(os.path.join(folder, "movie_catalog.parquet")))
    corpus = brute.corpus(cleaned, 60000)
    ids = [int(i) for i in corpus["id"]]
    texts = [brute.soup(r, ORDER) for _, r in corpus.iterrows()]
    vocab, weights = brute.fit(ids, texts, 30000)
    items = corpus.set_index("id")
    log = pd.read_parquet(os.path.join(folder, "title_requests.parquet"))
    first = log.sort_values("received_at").drop_duplicates("request_id")
    seed_of = {}
    for t, grp in items.reset_index().groupby("title"):
        g = grp.assign(_n=grp.popularity.isna(), _p=grp.popularity.fillna(0))
        seed_of[t] = int(g.sort_values(["_n", "_p", "id"], ascending=[True, False, True]).iloc[0]["id"])
    requests = {int(r.request_id): (r.title if isinstance(r.title, str) else None) for r in first.itertuples()}
    return dict(folder=folder, ids=ids, texts=texts, vocab=vocab, weights=weights, items=items,
                requests=requests, seed_of=seed_of)


def _seeds(ref):
    return sorted({ref["seed_of"][t] for t in ref["requests"].values() if t and t in ref["seed_of"]})


def test_cosine_scores(spark, ref):
    ids = sorted(ref["ids"])
    S = brute.score_matrix(ids, ref["weights"])
    pos = {i: r for r, i in enumerate(ids)}
    want = {}
    for q in _seeds(ref):
        for b, i in enumerate(ids):
            if i != q and set(ref["weights"][q]) & set(ref["weights"][i]):
                want[(q, i)] = round(S[pos[q], b], 6)
    got = {(r.query_id, r.id): r.score for r in jobs.cosine_scores(spark, ref["folder"]).collect()}
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in want) < 1e-9


def test_seed_vectors(spark, ref):
    got = {}
    for r in jobs.seed_vectors(spark, ref["folder"]).collect():
        got.setdefault(r.query_id, {})[r.term] = r.weight
    want = {q: ref["weights"][q] for q in _seeds(ref) if ref["weights"][q]}
    assert set(got) == set(want)
    for q, w in want.items():
        assert got[q] == pytest.approx(w, abs=1e-12)
        assert math.isclose(sum(x * x for x in got[q].values()), 1.0, abs_tol=1e-9)


def test_recommend_batch_cards(spark, ref):
    nn = brute.neighbours(ref["ids"], ref["weights"], 10)
    by_seed = {q: g.sort_values("rank") for q, g in nn.groupby("query_id")}
    want = set()
    for rid, title in ref["requests"].items():
        if not title or title not in ref["seed_of"]:
            continue
        for r in by_seed[ref["seed_of"][title]].itertuples():
            it = ref["items"].loc[r.id]
            poster = POSTER + it.poster_path if isinstance(it.poster_path, str) else ""
            want.add((rid, r.rank, it.title, poster, LINK + str(r.id), round(r.score, 6)))
    got = {(r.request_id, r.rank, r.title, r.poster, r.link, round(r.score, 6))
           for r in jobs.recommend_batch(spark, ref["folder"]).collect()}
    assert got == want
    lookup = {(r.request_id, r.rank, r.title, r.poster, r.link, round(r.score, 6))
              for r in jobs.neighbour_lookup_batch(spark, ref["folder"]).collect()}
    assert lookup == want


def test_results_json(spark, ref):
    import json

    bodies = {r.request_id: json.loads(r.body) for r in jobs.results_json(spark, ref["folder"]).collect()}
    assert set(bodies) == set(ref["requests"])
    for rid, title in ref["requests"].items():
        if not title:
            assert bodies[rid] == {"error": "Please provide movie name"}
        elif title not in ref["seed_of"]:
            assert bodies[rid] == {"error": f"'{title}' not found in database."}
        else:
            assert isinstance(bodies[rid], list) and len(bodies[rid]) == 10
            assert set(bodies[rid][0]) == {"title", "poster", "link"}


def test_explain_scores(spark, ref):
    got = jobs.explain_scores(spark, ref["folder"]).toPandas()
    nn = brute.neighbours(ref["ids"], ref["weights"], 10, seeds=_seeds(ref))
    w = ref["weights"]
    want = []
    for r in nn.itertuples():
        contrib = sorted(((-(w[r.query_id][t] * w[r.id][t]), t) for t in set(w[r.query_id]) & set(w[r.id])))[:3]
        want += [(r.query_id, r.id, k, t, -c) for k, (c, t) in enumerate(contrib, 1)]
    got_rows = sorted((r.query_id, r.id, r.term_rank, r.term) for r in got.itertuples())
    assert got_rows == sorted(x[:4] for x in want)


def test_top_terms_and_zero_vectors(spark, ref):
    w = ref["weights"]
    want = sorted((i, k, t) for i in w for k, (_, t) in enumerate(sorted((-x, t) for t, x in w[i].items())[:5], 1))
    got = sorted((r.id, r.term_rank, r.term) for r in jobs.top_terms_per_item(spark, ref["folder"]).collect())
    assert got == want
    zero = {r.id: r.n_tokens for r in jobs.zero_vector_items(spark, ref["folder"]).collect()}
    assert zero == {i: len(brute.tokens(t)) for i, t in zip(ref["ids"], ref["texts"]) if not w[i]}


def test_in_degree_and_answer_cache(spark, ref):
    nn = brute.neighbours(ref["ids"], ref["weights"], 10)
    deg = nn.groupby("id").agg(n=("rank", "size"), best=("rank", "min"))
    got = {r.id: (r.in_degree, r.best_rank) for r in jobs.neighbour_in_degree(spark, ref["folder"]).collect()}
    assert got == {i: ((int(deg.loc[i, "n"]), int(deg.loc[i, "best"])) if i in deg.index else (0, None))
                   for i in ref["ids"]}
    cache = jobs.title_answer_cache(spark, ref["folder"]).toPandas()
    assert set(cache.title) == set(ref["seed_of"])
    for title, seed in ref["seed_of"].items():
        rows = cache[cache.title == title].sort_values("rank")
        want = nn[nn.query_id == seed].sort_values("rank")
        assert list(rows.result_title) == [ref["items"].loc[i, "title"] for i in want.id]


def test_stage_stats_and_params(spark, ref):
    stats = {r.stage: (r.n_rows, r.n_cols) for r in jobs.stage_stats(spark, ref["folder"]).collect()}
    raw = pd.read_parquet(os.path.join(ref["folder"], "movie_catalog.parquet"))
    n = len(ref["ids"])
    assert stats["raw"] == (len(raw), 8)
    assert stats["cleaned"] == (n, 8)
    assert stats["capped"] == (n, 7)
    assert stats["soup"] == (n, 5)
    assert stats["matrix_deployed"] == (n, len(ref["vocab"]))
    params = {r.preset: r for r in jobs.model_params(spark, ref["folder"]).collect()}
    assert params["deployed"].row_cap == 60000 and params["staged"].row_cap is None
    assert params["deployed"].stop_words == len(ENGLISH_STOP_WORDS)
    assert params["deployed"].n_weights == sum(len(x) for x in ref["weights"].values())


def test_near_miss_titles(spark, ref):
    seed_of = ref["seed_of"]
    folded = {}
    for t, sid in seed_of.items():
        folded.setdefault(t.strip().lower(), []).append((t, sid))
    counts = {}
    for title in ref["requests"].values():
        if title and title not in seed_of:
            counts[title] = counts.get(title, 0) + 1
    want = {(t, n, s, sid) for t, n in counts.items() if t.strip().lower()
            for s, sid in folded.get(t.strip().lower(), [])}
    got = {(r.requested_title, r.n_requests, r.suggested_title, r.suggested_id)
           for r in jobs.near_miss_titles(spark, ref["folder"]).collect()}
    assert got == want


def test_request_latency_report(spark, ref):
    log = pd.read_parquet(os.path.join(ref["folder"], "title_requests.parquet"))
    g = log.groupby("request_id").agg(first=("received_at", "min"), sent=("requested_at", "first"),
                                      n=("received_at", "size"))
    g["hour"] = g["sent"].dt.hour
    got = {r.hour: r for r in jobs.request_latency_report(spark, ref["folder"]).collect()}
    for hour, grp in g.groupby("hour"):
        assert got[hour].n_requests == len(grp)
        assert got[hour].n_deliveries == int(grp.n.sum())
        assert got[hour].n_redelivered == int((grp.n > 1).sum())
        delay = (grp["first"] - grp["sent"]).dt.total_seconds() * 1000
        assert got[hour].max_delay_ms == pytest.approx(delay.max(), abs=1e-3)


def test_title_popularity_drift(spark, ref):
    log = pd.read_parquet(os.path.join(ref["folder"], "title_requests.parquet"))
    first = log.sort_values("received_at").drop_duplicates("request_id")
    first["day"] = first["requested_at"].dt.tz_convert("UTC").dt.date if first["requested_at"].dt.tz is not None else first["requested_at"].dt.date
    totals = first.groupby("day").size()
    items = ref["items"].reset_index()
    items["_n"] = items.popularity.isna()
    items["_p"] = items.popularity.fillna(0)
    order = items.sort_values(["_n", "_p", "id"], ascending=[True, False, True]).id.tolist()
    rank = {i: r for r, i in enumerate(order, 1)}
    want = {}
    for (day, title), grp in first.groupby(["day", "title"]):
        if title and title in ref["seed_of"]:
            seed = ref["seed_of"][title]
            want[(day, title)] = (seed, len(grp), len(grp) / totals[day], rank[seed])
    got = {(r.day, r.title): (r.seed_id, r.n_requests, r.day_share, r.popularity_rank)
           for r in jobs.title_popularity_drift(spark, ref["folder"]).collect()}
    assert set(got) == set(want)
    for key, (seed, n, share, rk) in want.items():
        assert got[key][0] == seed and got[key][1] == n and got[key][3] == rk
        assert got[key][2] == pytest.approx(share)
