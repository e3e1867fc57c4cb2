"""Plain-Python versions of the pipeline's rules, used as test oracles.

They are written independently of the Spark code: Python's ``re`` and ``str.lower``, a small
tag parser and dense NumPy matrices, all on small inputs held in memory.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pandas as pd

from simrec.config import ENGLISH_STOP_WORDS, NA_MARKERS

MARKERS = set(NA_MARKERS)
STOP = set(ENGLISH_STOP_WORDS)
TEXT = ["title", "overview", "genres", "keywords", "original_language", "poster_path"]
_SQ = re.compile(r"'((?:[^'\\]|\\.)*)'")


def is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or (isinstance(v, str) and v in MARKERS)


def na(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy().astype(object)
    for c in TEXT:
        out[c] = [None if is_missing(v) else v for v in out[c]]
    out["popularity"] = [None if is_missing(v) else float(v) for v in out["popularity"]]
    return out


def clean(raw: pd.DataFrame) -> pd.DataFrame:
    d = na(raw)
    d = d[d["title"].notna() & d["overview"].notna() & d["id"].notna()]
    d = d.sort_values("row_ord")
    return d.drop_duplicates("id", keep="first")


def _load_list(cell):
    try:
        return json.loads(cell)
    except ValueError:
        pass
    # Single-quoted strings: re-quote them as JSON strings.
    out, pos, in_dq = [], 0, False
    i = 0
    while i < len(cell):
        ch = cell[i]
        if in_dq:
            if ch == "\\":
                i += 2
                continue
            if ch == '"':
                in_dq = False
            i += 1
            continue
        if ch == '"':
            in_dq = True
            i += 1
            continue
        if ch == "'":
            m = _SQ.match(cell, i)
            if not m:
                raise ValueError("unterminated")
            body = m.group(1).replace("\\'", "'")
            out.append(cell[pos:i])
            out.append(json.dumps(json.loads('"' + body.replace('"', '\\"') + '"')))
            pos = i = m.end()
            continue
        i += 1
    out.append(cell[pos:])
    return json.loads("".join(out))


def tags(cell) -> list[str]:
    if cell is None or not (cell.startswith("[") and cell.endswith("]")):
        return []
    try:
        v = _load_list(cell)
    except ValueError:
        return []
    if not isinstance(v, list):
        return []
    names = []
    for e in v:
        if not isinstance(e, dict) or not isinstance(e.get("name"), str):
            return []
        names.append(e["name"].replace(" ", "").lower())
    return names


def soup(row, order) -> str:
    parts = {
        "overview": (row["overview"] or "").lower(),
        "genres": " ".join(tags(row["genres"])),
        "keywords": " ".join(tags(row["keywords"])),
    }
    return " ".join(parts[p] for p in order)


def tokens(text: str) -> list[str]:
    return re.findall(r"(?u)\b\w\w+\b", text.lower())


def corpus(cleaned: pd.DataFrame, cap) -> pd.DataFrame:
    d = cleaned.copy()
    d["_null"] = d["popularity"].isna()
    d["_p"] = d["popularity"].fillna(0.0).astype(float)
    d = d.sort_values(["_null", "_p", "id"], ascending=[True, False, True])
    return d.head(cap) if cap else d


def fit(ids, texts, max_features):
    """vocab DataFrame and weights dict {id: {term: w}} of a list of texts."""
    tfs = []
    for t in texts:
        c: dict[str, int] = {}
        for tok in tokens(t):
            if tok not in STOP:
                c[tok] = c.get(tok, 0) + 1
        tfs.append(c)
    cf: dict[str, int] = {}
    df: dict[str, int] = {}
    for c in tfs:
        for t, n in c.items():
            cf[t] = cf.get(t, 0) + n
            df[t] = df.get(t, 0) + 1
    kept = sorted(cf, key=lambda t: (-cf[t], t))[:max_features]
    n = len(texts)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    vocab = pd.DataFrame({"term": sorted(kept)})
    vocab["term_id"] = range(len(vocab))
    vocab["cf"] = [cf[t] for t in vocab["term"]]
    vocab["df"] = [df[t] for t in vocab["term"]]
    vocab["idf"] = [idf[t] for t in vocab["term"]]
    weights = {}
    for i, c in zip(ids, tfs):
        w = {t: n_ * idf[t] for t, n_ in c.items() if t in idf}
        norm = math.sqrt(sum(x * x for x in w.values()))
        weights[i] = {t: x / norm for t, x in w.items()} if norm > 0 else {}
    return vocab, weights


def score_matrix(ids, weights):
    terms = sorted({t for w in weights.values() for t in w})
    col = {t: j for j, t in enumerate(terms)}
    X = np.zeros((len(ids), len(terms)))
    for r, i in enumerate(ids):
        for t, w in weights[i].items():
            X[r, col[t]] = w
    return X @ X.T


def neighbours(ids, weights, k=10, seeds=None):
    ids = sorted(ids)
    S = np.round(score_matrix(ids, weights), 6)
    pos = {i: r for r, i in enumerate(ids)}
    rows = []
    for q in (ids if seeds is None else sorted(set(seeds))):
        r = pos[q]
        cand = sorted(((-S[r, c], ids[c]) for c in range(len(ids)) if ids[c] != q))[:k]
        for rank, (neg, i) in enumerate(cand, 1):
            rows.append((q, rank, i, -neg + 0.0))
    return pd.DataFrame(rows, columns=["query_id", "rank", "id", "score"])
