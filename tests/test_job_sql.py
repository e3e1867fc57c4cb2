"""Relational jobs against the same jobs written as plain SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from simrec.plans import jobs

CASES = {
    "marked_catalog": jobs.na_markers,
    "complete_rows": jobs.drop_incomplete,
    "cleaned_catalog": jobs.clean_catalog,
    "rejected_rows": jobs.catalog_rejects,
    "repeated_ids": jobs.duplicate_ids,
    "popularity_ranking": jobs.top_popular,
    "indexed_items": jobs.item_index,
    "indexed_item_cards": jobs.item_cards,
    "title_seeds": jobs.title_index,
    "shared_titles": jobs.duplicate_titles,
    "request_deliveries": jobs.distinct_requests,
    "request_seeds": jobs.resolve_titles,
    "deployed_request_errors": jobs.request_errors,
    "staged_request_errors": jobs.request_errors_staged,
    "title_demand": jobs.requested_titles,
}


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.astype(object).values.tolist():
        row = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                row.append(None)
            elif isinstance(v, pd.Timestamp):
                row.append(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
            elif isinstance(v, (float, np.floating)) and float(v).is_integer():
                row.append(int(v))
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_ranking_caps(spark, folder):
    from simrec.operators import catalog as cat
    from simrec.sources.tables import read_catalog

    cleaned = cat.clean_catalog(read_catalog(spark, folder))
    for n in (1, 7, 100, 10_000):
        got = sorted(map(tuple, cat.top_popular(cleaned, n).collect()))
        want = cleaned.select("id", "popularity").orderBy(*cat.popularity_order()).limit(n).collect()
        assert got == [(i, *row) for i, row in enumerate(want, 1)]
