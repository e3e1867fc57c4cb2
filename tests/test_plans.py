"""Physical plans: no all-pairs joins, no row-at-a-time Python, narrow scans."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from simrec.config import DEPLOYED
from simrec.operators import catalog as cat
from simrec.operators import requests as rq
from simrec.operators import similarity as sim
from simrec.operators import soup as sp
from simrec.operators import tfidf
from simrec.plans import evaluate
from simrec.plans.model import build_model
from simrec.sources.tables import read_catalog, read_requests

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def model(spark, tiny, tmp_path_factory):
    return build_model(spark, read_catalog(spark, tiny), DEPLOYED, str(tmp_path_factory.mktemp("plan")))


def test_cleaning_and_features_stay_in_the_jvm(spark, tiny):
    raw = read_catalog(spark, tiny)
    corpus = sp.with_soup(cat.clean_catalog(raw), DEPLOYED.soup_order).select("id", "soup")
    for df in (cat.clean_catalog(raw), cat.catalog_rejects(raw), cat.duplicate_ids(raw),
               tfidf.term_stats(tfidf.term_counts(corpus))):
        text = plan_text(df)
        assert not any(op in text for op in FORBIDDEN + ("Python",))


def test_tokens_are_computed_once(spark, tiny):
    corpus = sp.with_soup(cat.clean_catalog(read_catalog(spark, tiny)), DEPLOYED.soup_order)
    text = plan_text(tfidf.term_counts(corpus.select("id", "soup")))
    physical = text.split("\n\n")[0]
    assert physical.count("Generate") == 1
    assert text.count("regexp_extract_all") == 1


def test_neighbour_search_uses_only_the_block_kernel(model):
    text = plan_text(sim.nearest_neighbours(model.weights, model.item_ids, 10))
    assert not any(op in text for op in FORBIDDEN)
    assert "FlatMapGroupsInPandas" in text
    assert "ArrowEvalPython" not in text
    # The seed-level de-duplication and the ranking share one exchange on query_id.
    tree = text.split("\n\n")[0]
    ranking = tree.split("FlatMapGroupsInPandas")[0]
    assert ranking.count("Exchange") == 1


def test_single_seed_has_no_shuffle_of_the_weights(model):
    text = plan_text(sim.scores_for_seed(model.weights, 1))
    assert "BroadcastHashJoin" in text
    assert not any(op in text for op in FORBIDDEN)


def test_scans_read_only_needed_columns(spark, tiny):
    reqs = read_requests(spark, tiny)
    text = plan_text(rq.distinct_requests(reqs).select("request_id", "n_deliveries"))
    assert "ReadSchema: struct<request_id:bigint" in text
    narrow = plan_text(read_catalog(spark, tiny).select("id", F.col("popularity")))
    assert "ReadSchema: struct<id:bigint,popularity:double>" in narrow


def test_a_large_corpus_gets_more_tasks(spark):
    corpus = spark.createDataFrame([(1, "red fox"), (2, "red owl")], "id long, soup string")
    assert tfidf.term_counts(corpus, n_items=30 * tfidf.ITEMS_PER_TASK).rdd.getNumPartitions() == 30


def test_small_partitions_of_a_large_corpus_are_not_merged(spark):
    corpus = spark.range(100).selectExpr("id", "concat('red fox', id) AS soup")
    assert tfidf.term_counts(corpus, n_items=3 * tfidf.ITEMS_PER_TASK).rdd.getNumPartitions() >= 3


def test_genre_lists_are_compared_without_remembering_pairs(spark):
    tags = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"]), (3, ["b"]), (4, ["c"]), (5, [])], "id long, genres array<string>")
    chance = evaluate._chance(tags, 5)
    assert {r.id: r.chance for r in chance.collect()} == {1: 0.5, 2: 0.5, 3: 0.5, 4: 0.0}
    assert not re.search(r"keys=\[[^]]*others", plan_text(chance), re.I)
