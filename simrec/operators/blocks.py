"""NumPy kernel that scores one block of seed vectors against one block of item vectors.

Spark partitions the all-pairs work into block pairs (see ``simrec.operators.similarity``);
each ``applyInPandas`` call receives the packed vectors of two blocks and computes their exact
dot products, one pair of packs at a time.  Terms that are dense in the block pair go through one matrix product; the rest
are joined term by term and scattered with ``bincount``.  Only the rows a caller asked for
leave the task: the near-top-k per seed, or every pair sharing a
term.  Scores leave unrounded; rounding and final ranking happen in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# A candidate within this distance of the k-th best unrounded score may still tie with it
# after rounding to six decimals, so it is passed on for the exact ranking in Spark.
ROUNDING_MARGIN = 2e-6
_MAX_PAIRS_PER_CHUNK = 2_000_000
TILE_ROWS = 1024

OUTPUT_SCHEMA = "query_id long, id long, score double"
PACK_SCHEMA = "pack int, ids binary, sizes binary, terms binary, weights binary"


def _local_rows(ids: np.ndarray):
    uniq = np.unique(ids)
    return uniq, np.searchsorted(uniq, ids)


def score_matrix(l_row, l_term, l_w, n_l, r_row, r_term, r_w, n_r, dense_fraction=0.01):
    """Dense ``n_l x n_r`` matrix of dot products of two sparse blocks.

    A term goes through the matrix product when it is held by many rows on both sides
    (count_left * count_right >= dense_fraction * n_l * n_r); there the product beats pairing
    entries one by one."""
    S = np.zeros((n_l, n_r))
    if len(l_term) == 0 or len(r_term) == 0:
        return S
    vocab = np.union1d(l_term, r_term)
    li = np.searchsorted(vocab, l_term)
    ri = np.searchsorted(vocab, r_term)
    n_terms = len(vocab)
    cl = np.bincount(li, minlength=n_terms)
    cr = np.bincount(ri, minlength=n_terms)
    shared = (cl > 0) & (cr > 0)
    dense = shared & (cl.astype(np.float64) * cr >= dense_fraction * n_l * n_r)
    if dense.any():
        d_terms = np.nonzero(dense)[0]
        col = np.full(n_terms, -1, dtype=np.int64)
        col[d_terms] = np.arange(len(d_terms))
        ml, mr = dense[li], dense[ri]
        A = np.zeros((n_l, len(d_terms)))
        A[l_row[ml], col[li[ml]]] = l_w[ml]
        B = np.zeros((n_r, len(d_terms)))
        B[r_row[mr], col[ri[mr]]] = r_w[mr]
        S += A @ B.T
    sparse = shared & ~dense
    ml, mr = sparse[li], sparse[ri]
    if ml.any():
        lt, lr, lw = li[ml], l_row[ml], l_w[ml]
        order = np.argsort(ri[mr], kind="stable")
        rt, rr, rw = ri[mr][order], r_row[mr][order], r_w[mr][order]
        start = np.searchsorted(rt, np.arange(n_terms), side="left")
        count = np.bincount(rt, minlength=n_terms)
        rep = count[lt]
        ends = np.cumsum(rep)
        total = int(ends[-1]) if len(ends) else 0
        flat_size = n_l * n_r
        a = 0
        while a < len(lt) and total > 0:
            base = ends[a - 1] if a > 0 else 0
            b = int(np.searchsorted(ends, base + _MAX_PAIRS_PER_CHUNK, side="right"))
            b = max(b, a + 1)
            rep_c = rep[a:b]
            n = int(rep_c.sum())
            if n:
                left = np.repeat(np.arange(a, b), rep_c)
                offset = np.arange(n) - np.repeat(np.cumsum(rep_c) - rep_c, rep_c)
                right = np.repeat(start[lt[a:b]], rep_c) + offset
                flat = lr[left] * n_r + rr[right]
                S += np.bincount(flat, weights=lw[left] * rw[right], minlength=flat_size).reshape(
                    n_l, n_r
                )
            a = b
    return S


def _top_k_rows(S, l_ids, r_ids, k):
    """Per row of S, the positive entries that can still be among the k best after rounding."""
    n_r = S.shape[1]
    if n_r > k:
        kth = np.partition(S, n_r - k, axis=1)[:, n_r - k]
        cand = (S >= (kth - ROUNDING_MARGIN)[:, None]) & (S > 0)
    else:
        cand = S > 0
    for row in np.flatnonzero(cand.sum(axis=1) > 2 * k):
        cand[row] = _without_late_ties(S[row], cand[row], k)
    rows, cols = np.nonzero(cand)
    return l_ids[rows], r_ids[cols], S[rows, cols]


def _without_late_ties(scores, cand, k):
    """Drop candidates that k others with smaller ids equal or beat; columns ascend by id.

    Rounding keeps that order, so none of them can be among the k best."""
    cols = np.flatnonzero(cand)
    values = scores[cols]
    kept, best, at = list(range(k)), sorted(values[:k]), k
    while at < len(values):
        better = np.flatnonzero(values[at:] > best[0])
        if not len(better):
            break
        at += int(better[0])
        kept.append(at)
        best = sorted([*best[1:], values[at]])
        at += 1
    out = np.zeros_like(cand)
    out[cols[kept]] = True
    return out


def _exclude_self(S, l_ids, r_ids):
    pos = np.searchsorted(r_ids, l_ids)
    pos = np.minimum(pos, len(r_ids) - 1)
    hit = r_ids[pos] == l_ids
    S[np.nonzero(hit)[0], pos[hit]] = -1.0


def block_pair_kernel(mode: str, k: int = 10, symmetric: bool = False,
                      dense_fraction: float = 0.01, seeds_are_items: bool = True):
    """Build the ``applyInPandas`` function for one block pair.

    Input columns: g1, g2 (block pair), side (0 = seed block, 1 = item block), id, term_id,
    weight.  In symmetric mode both blocks come from one item set: rows of block g1 are the
    seeds and rows of block g2 the items, and when g1 != g2 the pair is also answered in the
    other direction, so each unordered block pair is scored once.  Seeds that are items never find
    themselves.

    mode: "topk" (near-top-k positive scores per seed) or "shared" (every pair sharing a term)."""

    def run(key, pdf):
        g1, g2 = int(key[0]), int(key[1])
        side = pdf["side"].to_numpy()
        ids = pdf["id"].to_numpy(np.int64)
        tid = pdf["term_id"].to_numpy(np.int64)
        w = pdf["weight"].to_numpy(np.float64)
        same_block = symmetric and g1 == g2
        lm = np.ones(len(pdf), dtype=bool) if same_block else side == 0
        rm = lm if same_block else side == 1
        l_ids, l_row = _local_rows(ids[lm])
        r_ids, r_row = _local_rows(ids[rm])
        if len(l_ids) == 0 or len(r_ids) == 0:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        l_tid, l_w = tid[lm], w[lm]
        r_tid, r_w = tid[rm], w[rm]
        parts = []
        # The seed side is scored in tiles of at most TILE_ROWS rows, so a large block never
        # needs more than TILE_ROWS x (items in block) scores in memory at once.
        order = np.argsort(l_row, kind="stable")
        l_row, l_tid, l_w = l_row[order], l_tid[order], l_w[order]
        for lo in range(0, len(l_ids), TILE_ROWS):
            hi = min(lo + TILE_ROWS, len(l_ids))
            a, b = np.searchsorted(l_row, [lo, hi])
            t_ids = l_ids[lo:hi]
            S = score_matrix(l_row[a:b] - lo, l_tid[a:b], l_w[a:b], hi - lo,
                             r_row, r_tid, r_w, len(r_ids), dense_fraction)
            if seeds_are_items:
                _exclude_self(S, t_ids, r_ids)
            parts += _emit(S, t_ids, r_ids, same_block)
        q = np.concatenate([p[0] for p in parts])
        i = np.concatenate([p[1] for p in parts])
        s = np.concatenate([p[2] for p in parts])
        return pd.DataFrame({"query_id": q.astype(np.int64), "id": i.astype(np.int64), "score": s})

    def _emit(S, t_ids, r_ids, same_block):
        if mode == "topk":
            out = [_top_k_rows(S, t_ids, r_ids, k)]
            if symmetric and not same_block:
                # Seeds of the other block: each tile contributes its own near-top-k, and the
                # union over tiles still holds every seed's true top k.
                out.append(_top_k_rows(S.T, r_ids, t_ids, k))
            return out
        if mode == "shared":
            rows, cols = np.nonzero(S > 0)
            out = [(t_ids[rows], r_ids[cols], S[rows, cols])]
            if symmetric and not same_block:
                out.append((r_ids[cols], t_ids[rows], S[rows, cols]))
            return out
        raise ValueError(f"unknown mode {mode!r}")

    return run


def pack_vectors(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """One row with the vectors of a pack: item ids, their numbers of entries, term ids and weights."""
    pdf = pdf.sort_values("id", kind="stable")
    ids, sizes = np.unique(pdf["id"].to_numpy(np.int64), return_counts=True)
    return pd.DataFrame({
        "pack": [key[0]], "ids": [ids.tobytes()], "sizes": [sizes.astype(np.int32).tobytes()],
        "terms": [pdf["term_id"].to_numpy(np.int32).tobytes()],
        "weights": [pdf["weight"].to_numpy(np.float64).tobytes()]})


def _unpacked(row, side: int) -> pd.DataFrame:
    ids = np.repeat(np.frombuffer(row.ids, np.int64), np.frombuffer(row.sizes, np.int32))
    return pd.DataFrame({"side": side, "id": ids, "term_id": np.frombuffer(row.terms, np.int32),
                         "weight": np.frombuffer(row.weights, np.float64)})


def _still_near(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """Rows of each query that can still be among its k best after rounding."""
    query, score = found["query_id"].to_numpy(), found["score"].to_numpy()
    order = np.lexsort((-score, query))
    query, score = query[order], score[order]
    start = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
    size = np.diff(np.r_[start, len(query)])
    kth = np.where(size >= k, score[start + np.minimum(size, k) - 1], 0.0)
    return found.iloc[order[score >= np.repeat(kth, size) - ROUNDING_MARGIN]]


def pack_pair_scorer(mode: str, k: int = 10, symmetric: bool = False, seeds_are_items: bool = True):
    """Build the ``applyInPandas`` function for one pair of blocks, given as rows of packs.

    Near-top-k rows are cut again after each seed pack, so they don't grow with the number of packs;
    the rows of mode "shared" leave as soon as a pair of packs is scored."""
    kernel = block_pair_kernel(mode, k=k, symmetric=symmetric, seeds_are_items=seeds_are_items)

    def run(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packs = pd.concat(list(parts)).sort_values("pack")
        same_block = symmetric and key[0] == key[1]
        seeds = list(packs[packs["side"] == 0].itertuples())
        items = seeds if same_block else list(packs[packs["side"] == 1].itertuples())
        best = None
        for seed in seeds:
            left = _unpacked(seed, 0)
            found = [] if best is None else [best]
            for item in items:
                if same_block and item.pack < seed.pack:
                    continue
                alone = same_block and item.pack == seed.pack
                # In one block, the kernel needs only to know whether both packs are the same.
                pair = (0, 0) if alone else (0, 1)
                scored = kernel(pair, left if alone else pd.concat([left, _unpacked(item, 1)]))
                if mode == "shared":
                    yield scored
                elif len(scored):
                    found.append(scored)
            if found:
                best = _still_near(pd.concat(found), k)
        if best is not None:
            yield best

    return run
