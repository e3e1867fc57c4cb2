"""The block-pair kernel and the Spark neighbour search against dense brute force."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from simrec.operators import blocks
from simrec.operators.blocks import block_pair_kernel, score_matrix
from simrec.operators.similarity import nearest_neighbours, pairs_above


def _random_vectors(rng, n, n_terms, density):
    rows = []
    for i in range(n):
        terms = np.nonzero(rng.random(n_terms) < density)[0]
        if len(terms) == 0:
            continue
        w = rng.random(len(terms))
        w /= np.linalg.norm(w)
        rows += [(i * 7 + 3, int(t), float(x)) for t, x in zip(terms, w)]
    return pd.DataFrame(rows, columns=["id", "term_id", "weight"])


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 40), st.integers(1, 60),
       st.floats(0.01, 0.6), st.floats(0.0, 1.0))
def test_score_matrix_matches_dense(seed, n, n_terms, density, dense_fraction):
    rng = np.random.default_rng(seed)
    v = _random_vectors(rng, n, n_terms, density)
    ids, row = np.unique(v.id.to_numpy(), return_inverse=True)
    X = np.zeros((len(ids), n_terms))
    X[row, v.term_id] = v.weight
    tid, w = v.term_id.to_numpy(), v.weight.to_numpy()
    S = score_matrix(row, tid, w, len(ids), row, tid, w, len(ids), dense_fraction)
    assert np.allclose(S, X @ X.T, atol=1e-12)


def test_kernel_topk_keeps_ties_near_the_cut():
    pdf = pd.DataFrame({"side": [0] * 3, "id": [1, 2, 3], "term_id": [0, 0, 0],
                        "weight": [1.0, 1.0, 1.0]})
    out = block_pair_kernel("topk", k=1, symmetric=True)((0, 0), pdf)
    # Every pair ties at 1.0, so all candidates pass to the exact ranking.
    assert len(out) == 6 and set(out.score) == {1.0}


def _brute(v, k):
    ids = sorted(set(v.id))
    pos = {i: r for r, i in enumerate(ids)}
    X = np.zeros((len(ids), v.term_id.max() + 1))
    for r in v.itertuples():
        X[pos[r.id], r.term_id] = r.weight
    S = np.round(X @ X.T, 6)
    rows = []
    for a, q in enumerate(ids):
        cand = sorted((-S[a, b], ids[b]) for b in range(len(ids)) if b != a)[:k]
        rows += [(q, rank, i, -s + 0.0) for rank, (s, i) in enumerate(cand, 1)]
    return S, ids, pd.DataFrame(rows, columns=["query_id", "rank", "id", "score"])


def test_spark_neighbours_any_block_size(spark):
    rng = np.random.default_rng(7)
    v = _random_vectors(rng, 60, 25, 0.15)
    weights = spark.createDataFrame(v)
    items = weights.select("id").distinct()
    S, ids, want = _brute(v, 4)
    for block_size in (5, 17, 1000):
        got = nearest_neighbours(weights, items, k=4, block_size=block_size).toPandas()
        got = got.sort_values(["query_id", "rank"]).reset_index(drop=True)
        assert got[["query_id", "rank", "id"]].values.tolist() == want[["query_id", "rank", "id"]].values.tolist()
        assert np.allclose(got.score, want.score)
        pairs = {(r.id_a, r.id_b) for r in pairs_above(weights, 0.5).collect()}
        assert pairs == {(ids[a], ids[b]) for a in range(len(ids)) for b in range(a + 1, len(ids))
                         if S[a, b] >= 0.5}


def test_seed_subset_and_empty_vectors(spark):
    rng = np.random.default_rng(11)
    v = _random_vectors(rng, 30, 10, 0.2)
    weights = spark.createDataFrame(v)
    # Two extra items without any vector entry still fill lists at score 0.
    items = weights.select("id").distinct().union(spark.createDataFrame([(0,), (1,)], "id long"))
    seeds = spark.createDataFrame([(int(v.id.iloc[0]),), (0,)], "query_id long")
    got = nearest_neighbours(weights, items, k=5, seeds=seeds, block_size=8).toPandas()
    assert set(got.query_id) == {int(v.id.iloc[0]), 0}
    zero = got[got.query_id == 0].sort_values("rank")
    all_ids = sorted([0, 1] + sorted(set(v.id)))
    assert list(zero.id) == [i for i in all_ids if i != 0][:5]
    assert set(zero.score) == {0.0}


def test_block_sizing():
    from simrec.operators.similarity import _blocks_for

    # Blocks never exceed the size limit ...
    assert _blocks_for(930_000, 8192, cores=8, symmetric=True) == 114
    # ... and small catalogs still give every core at least two block pairs.
    assert _blocks_for(15_174, 8192, cores=8, symmetric=True) == 6
    assert _blocks_for(15_174, 8192, cores=8, symmetric=False) == 16
    # Never more blocks than items.
    assert _blocks_for(2, 8192, cores=64, symmetric=True) == 2


def test_ties_do_not_grow_with_the_square_of_their_number(spark):
    n, k = 3000, 10
    scores = np.ones((50, n))
    rows, ids, _ = blocks._top_k_rows(scores, np.arange(50), np.arange(n), k)
    assert len(rows) == 50 * k and ids.max() == k - 1
    rng = np.random.default_rng(4)
    scores = rng.integers(1, 6, (40, 300)) / 5
    rows, ids, _ = blocks._top_k_rows(scores, np.arange(40), np.arange(300), k)
    for i in range(40):
        assert set(np.lexsort((np.arange(300), -scores[i]))[:k]) <= set(ids[rows == i])


def _packed(vectors, items_per_pack, side):
    packs = []
    ids = np.unique(vectors.id)
    for at in range(0, len(ids), items_per_pack):
        part = vectors[vectors.id.isin(ids[at:at + items_per_pack])]
        packs.append(blocks.pack_vectors((at,), part).assign(side=side))
    return pd.concat(packs)


def test_every_score_leaves_by_the_pair_of_packs():
    v = _random_vectors(np.random.default_rng(5), 60, 25, 0.3)
    S, ids, _ = _brute(v, 4)
    parts = pd.concat([_packed(v, 6, 0), _packed(v, 20, 1)])
    out = list(blocks.pack_pair_scorer("shared")((0, 0), iter([parts])))
    assert max(map(len, out)) <= 6 * 20
    got = {(r.query_id, r.id) for r in pd.concat(out).itertuples()}
    assert got == {(ids[a], ids[b]) for a, b in zip(*np.nonzero(S > 0)) if a != b}


def test_candidates_do_not_grow_with_the_packs_of_a_block():
    v = _random_vectors(np.random.default_rng(6), 120, 25, 0.3)
    _, _, want = _brute(v, 3)
    for size in (3, 120):
        (out,) = blocks.pack_pair_scorer("topk", k=3, symmetric=True)((0, 0), iter([_packed(v, size, 0)]))
        assert len(out) <= 120 * 4
        assert set(zip(want.query_id, want.id)) <= set(zip(out.query_id, out.id))
