"""The whole pipeline on the hand-worked six-movie catalog."""

import pytest

from simrec.config import DEPLOYED
from simrec.plans import jobs
from simrec.plans.model import build_model
from simrec.sources.tables import read_catalog
from tests import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    golden.write_folder(spark, path)
    return path


@pytest.fixture(scope="module")
def model(spark, folder, tmp_path_factory):
    return build_model(spark, read_catalog(spark, folder), DEPLOYED, str(tmp_path_factory.mktemp("m")))


def test_cleaning(spark, folder):
    kept = sorted((r.id, r.title) for r in jobs.clean_catalog(spark, folder).collect())
    assert kept == [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta"), (5, "Empty"), (6, "Gamma")]
    reasons = {r.row_ord: r.reason for r in jobs.catalog_rejects(spark, folder).collect()}
    assert reasons == {2: "repeated_id", 3: "missing_title", 8: "missing_overview"}


def test_vocabulary(model):
    rows = {r.term: r for r in model.vocab.collect()}
    assert set(rows) == set(golden.IDF)
    for term, idf in golden.IDF.items():
        assert rows[term].idf == pytest.approx(idf, abs=1e-6)
        assert (rows[term].cf, rows[term].df) == golden.CF_DF[term]
    assert sorted(rows, key=lambda t: rows[t].term_id) == sorted(rows)


def test_weights(model):
    got = {}
    for r in model.weights.collect():
        got.setdefault(r.id, {})[r.term] = r.weight
    for item, terms in golden.WEIGHTS.items():
        assert set(got.get(item, {})) == set(terms)
        for t, w in terms.items():
            assert got[item][t] == pytest.approx(w, abs=1e-6)


@pytest.mark.parametrize("block_size", [1, 2, 2048])
def test_neighbours(model, block_size):
    from simrec.operators.similarity import nearest_neighbours

    nn = nearest_neighbours(model.weights, model.item_ids, k=3, block_size=block_size).collect()
    got = {}
    for r in sorted(nn, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert got == golden.TOP3


def test_resolution_both_presets(spark, folder):
    got = {r.request_id: (r.seed_deployed, r.seed_staged) for r in jobs.resolve_titles(spark, folder).collect()}
    assert got == {rid: (d, s) for rid, _, d, s in golden.REQUESTS}


def test_errors(spark, folder):
    dep = {r.request_id: r.error for r in jobs.request_errors(spark, folder).collect()}
    assert dep == {
        3: "' Alpha\t' not found in database.", 4: "'alpha' not found in database.",
        5: "'Silent' not found in database.", 6: "' ' not found in database.",
        7: "Please provide movie name", 8: "Please provide movie name",
    }
    stg = {r.request_id: r.error for r in jobs.request_errors_staged(spark, folder).collect()}
    assert stg == {4: "Movie not found in database", 5: "Movie not found in database",
                   6: "Movie not found in database", 7: "Please provide movie name",
                   8: "Please provide movie name"}


def test_empty_vocabulary_is_an_error(spark, tmp_path):
    from simrec.operators.tfidf import EmptyVocabularyError

    rows = [(0, 1, "A", "the of a", None, None, "en", 1.0, None)]
    raw = spark.createDataFrame(rows, golden.CATALOG_SCHEMA)
    with pytest.raises(EmptyVocabularyError):
        build_model(spark, raw, DEPLOYED, str(tmp_path / "m"))
