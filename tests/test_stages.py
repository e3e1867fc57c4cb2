"""The build's stages: what they leave for later jobs, and how often they read the raw catalog."""

import os
import re

import pytest
from pyspark.sql import functions as F

from simrec.operators import catalog as cat
from simrec.plans import jobs
from simrec.sources.tables import read_catalog, write_and_count
from tests.golden import tag
from tests.test_plans import plan_text


def rows(df):
    return sorted(map(repr, df.collect()))


def write_catalog(catalog, folder):
    catalog.write.mode("overwrite").parquet(os.path.join(folder, "movie_catalog.parquet"))


def test_later_steps_read_the_last_run(spark, tiny, scratch_dir):
    """A second run replaces the tables that the first one left."""
    with pytest.raises(LookupError):
        jobs.soup_from_cleaned(spark, scratch_dir)
    catalog = read_catalog(spark, tiny)
    for part in (catalog.where("id % 2 = 0"), catalog):
        write_catalog(part, scratch_dir)
        cleaned = jobs.clean_catalog(spark, scratch_dir)
        soups = jobs.soup_from_cleaned(spark, scratch_dir)
        assert soups.count() == cleaned.count()
        assert rows(soups) == rows(jobs.make_soup_staged(spark, scratch_dir))
    assert rows(jobs.vectorize_current(spark, scratch_dir)) == rows(jobs.build_model_staged(spark, tiny))
    assert rows(jobs.build_model_by_steps(spark, tiny)) == rows(jobs.build_model_staged(spark, tiny))


def test_cleaning_does_not_shuffle_texts(spark, tiny):
    plan = plan_text(cat.clean_catalog(read_catalog(spark, tiny)))
    assert "LeftAnti" in plan
    assert not re.search(r"\) Exchange\b", plan)
    shuffled = [line for line in plan.splitlines() if "BroadcastExchange" in line]
    assert shuffled and "overview" not in plan.split("BroadcastExchange")[-1].split("Arguments")[0]


@pytest.mark.parametrize("job", [jobs.resolve_titles, jobs.zero_vector_items, jobs.stage_stats])
def test_the_catalog_is_cleaned_once(spark, tiny, monkeypatch, job):
    cleanings, clean = [], cat.clean_catalog
    monkeypatch.setattr(cat, "clean_catalog", lambda raw: cleanings.append(1) or clean(raw))
    assert not any("movie_catalog" in f for f in job(spark, tiny).inputFiles())
    assert len(cleanings) == 1


def test_rows_are_counted_while_written(spark, scratch_dir):
    for n in (0, 7):
        table, counted = write_and_count(spark.range(n), os.path.join(scratch_dir, f"n{n}"))
        assert (counted, table.count()) == (n, n)


def test_equal_movies_are_grouped_without_their_pairs(spark, scratch_dir, monkeypatch):
    n = 3000
    text = F.when(F.col("id") < n, "a robot dreams of heists").when(F.col("id") < n + 2, "two lovers in paris").otherwise(
        F.concat(F.lit("story number x"), "id"))
    write_catalog(spark.range(n + 10).select(
        F.col("id").alias("row_ord"), "id", F.concat(F.lit("t"), "id").alias("title"), text.alias("overview"),
        F.lit(tag("Drama")).alias("genres"), F.lit(None).cast("string").alias("keywords"), F.lit("en").alias("original_language"),
        F.lit(1.0).alias("popularity"), F.lit("/p.jpg").alias("poster_path")), scratch_dir)
    compared = []
    pairs_above = jobs.sim.pairs_above
    monkeypatch.setattr(jobs.sim, "pairs_above", lambda w, t: compared.append(w.select("id").distinct().count()) or pairs_above(w, t))
    groups = jobs.near_duplicate_groups(spark, scratch_dir).groupBy("group_id", "group_size").count().collect()
    assert sorted(map(tuple, groups)) == [(0, n, n), (n, 2, 2)]
    assert compared == [10]
