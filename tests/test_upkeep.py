"""Jobs that keep models, lists and titles in order, against plain-Python versions on the smallest tables."""

import csv
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from simrec.config import DEPLOYED
from simrec.plans import evaluate, export, jobs, refresh, releases
from simrec.plans.model import Model, deployed_corpus
from simrec.sources.tables import read_catalog, read_requests
from simrec.streaming import trending
from tests import brute
from tests.test_releases import _vector, new, old, requests


def same_lists(got, want):
    """Equal lists, whatever the order of movies whose scores differ by rounding only."""
    assert got.keys() == want.keys()
    for q, found in got.items():
        assert [s for _, s in found] == pytest.approx([s for _, s in want[q]], abs=2e-6)
        last = found[-1][1] if found else 0
        assert {i for i, s in found if s > last + 2e-6} == {i for i, s in want[q] if s > last + 2e-6}


def as_lists(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out[r.query_id].append((r.id, r.score))
    return dict(out)


def test_refreshed_neighbours(spark, tiny, old, new):
    got = refresh.refresh_neighbours(spark, tiny).collect()
    weights = {i: _vector(text, old.idf) for i, text in new.soups.items()}
    want = {q: [(int(r.id), r.score) for r in g.itertuples()] for q, g in brute.neighbours(list(weights), weights).groupby("query_id")}
    same_lists(as_lists(got), want)
    for r in got:
        assert r.added == (r.id not in {i for i, _ in old.near.get(r.query_id, [])})


@pytest.mark.parametrize("reserve", [10, 30])
def test_refreshing_again_and_with_nothing_new(spark, tiny, scratch_dir, old, reserve):
    path = os.path.join(scratch_dir, "stored")
    catalog = read_catalog(spark, tiny, "earlier_catalog")
    stored = refresh.build_model(spark, catalog, DEPLOYED, path)
    lists = refresh.write_and_read(refresh.sim.nearest_neighbours(stored.weights, stored.item_ids, reserve), os.path.join(path, "near"))
    cleaned = spark.read.parquet(os.path.join(path, "cleaned"))
    model, unchanged = refresh.refresh(stored, lists, deployed_corpus(cleaned, DEPLOYED), os.path.join(scratch_dir, "again"))
    assert sorted(map(tuple, unchanged.collect())) == sorted(map(tuple, lists.collect()))
    assert spark.read.parquet(os.path.join(model.path, "to_score")).count() == 0
    for step, part in enumerate((cleaned.where("id % 7 > 0"), cleaned)):
        model, lists = refresh.refresh(model, lists, deployed_corpus(part, DEPLOYED), os.path.join(scratch_dir, f"step{step}"))
        assert Model.load(spark, model.path).items.count() == part.count()
    same_lists({q: found[:10] for q, found in as_lists(lists.collect()).items()}, old.near)


def test_vocabulary_caps(spark, tiny, new):
    caps = (50, 400, 10**6, 10**7)
    got = {r.max_features: r for r in evaluate.evaluate_vocabulary_caps(spark, tiny, caps).collect()}
    rows = new.cleaned[new.cleaned["id"].isin(new.soups)]
    genres = {int(r["id"]): set(brute.tags(r["genres"])) for _, r in rows.iterrows()}
    texts = {int(r["id"]): brute.soup(r, ("overview", "keywords")) for _, r in rows.iterrows()}
    assert tuple(got[10**6])[1:] == tuple(got[10**7])[1:]
    for cap in caps[:3]:
        vocab, weights = brute.fit(list(texts), list(texts.values()), cap)
        seeds = [i for i in texts if genres[i] and weights[i]]
        near = brute.neighbours(list(texts), weights, 10, seeds).groupby("query_id")["id"].apply(list)
        share = lambda i, others: sum(bool(genres[i] & genres[j]) for j in others) / len(others)
        assert (got[cap].n_terms, got[cap].n_seeds) == (len(vocab), len(seeds))
        assert got[cap].precision == pytest.approx(sum(share(i, near[i]) for i in seeds) / len(seeds), abs=2e-3)
        assert got[cap].chance == pytest.approx(sum(share(i, [j for j in texts if j != i]) for i in seeds) / len(seeds))


def test_dump_check(spark, tiny, scratch_dir):
    sizes = {}
    for name in ("earlier_catalog", "movie_catalog"):
        raw = brute.na(pd.read_parquet(os.path.join(tiny, f"{name}.parquet")))
        sizes[name] = {c: sum(bool(brute.tags(v)) if c in ("genres", "keywords") else not brute.is_missing(v) for v in raw[c]) / len(raw)
                       for c in raw.columns if c != "row_ord"}
    got = {r["column"]: tuple(r)[1:] for r in releases.check_new_dump(spark, tiny).collect()}
    assert got.keys() == sizes["movie_catalog"].keys()
    for c, (before, now, alarm) in got.items():
        assert (before, now) == pytest.approx((sizes["earlier_catalog"][c], sizes["movie_catalog"][c]))
        assert not alarm
    catalog = read_catalog(spark, tiny)
    catalog.write.parquet(os.path.join(scratch_dir, "earlier_catalog.parquet"))
    # A changed cell format: plain lists instead of records.
    catalog.withColumn("genres", F.lit("Drama, Crime")).write.parquet(os.path.join(scratch_dir, "movie_catalog.parquet"))
    assert [r["column"] for r in releases.check_new_dump(spark, scratch_dir).where("alarm").collect()] == ["genres"]
    with pytest.raises(releases.DumpAlarm, match="genres"):
        releases.build_checked_model(spark, scratch_dir)
    with pytest.raises(releases.DumpAlarm):
        releases.compare_dumps(catalog, catalog.limit(0))


def test_completed_titles(spark, tiny, new, requests):
    asked = Counter(requests["title"].dropna())
    matching = defaultdict(list)
    for title in new.seeds:
        form = re.sub(r"^[\t-\r \x85\xa0  -     　]+", "", title).lower()
        for n in range(1, len(form) + 1):
            matching[form[:n]].append((-asked[title], title))
    want = {(typed, rank, title, -n) for typed, found in matching.items() for rank, (n, title) in enumerate(sorted(found)[:10], 1)}
    got = jobs.complete_titles(spark, tiny)
    assert got.columns == ["typed", "rank", "title", "n_requests"]
    assert set(map(tuple, got.collect())) == want


def trends(log, seeds):
    """Window start -> ten most requested movies as (id, requests)."""
    counts = defaultdict(Counter)
    for r in log.itertuples():
        if r.title and r.title in seeds:
            hour = r.requested_at.to_pydatetime().replace(minute=0, second=0, microsecond=0, tzinfo=timezone.utc)
            for back in range(24):
                counts[hour - timedelta(hours=back)][seeds[r.title]] += 1
    return {start: sorted(((-n, i) for i, n in c.items()))[:10] for start, c in counts.items()}


def test_trending_movies_across_restarts(spark, tiny, scratch_dir, new, requests):
    titles = spark.createDataFrame([(t, i, t) for t, i in new.seeds.items()], "title string, id long, name string")
    log = read_requests(spark, tiny)
    cut = requests["received_at"].quantile(0.5)
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "server")
    for part in (log.where(F.col("received_at") <= F.lit(cut)), log.where(F.col("received_at") > F.lit(cut)), log.limit(0)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        trending.serve_trending(spark, titles, inbox, out, state_partitions=2).awaitTermination()
    got = defaultdict(list)
    for r in trending.read_trending(spark, out).withColumn("seconds", F.unix_seconds("window_start")).collect():
        assert new.seeds[r.title] == r.id
        got[datetime.fromtimestamp(r.seconds, timezone.utc)].append((r.rank, -r.n_requests, r.id))
    want = trends(requests, new.seeds)
    assert {start: [x[1:] for x in sorted(found)] for start, found in got.items()} == want
    whole = trending.trending_movies(spark, tiny)
    assert whole.columns == ["window_start", "rank", "id", "title", "n_requests"]
    assert whole.count() == sum(map(len, want.values()))


def test_exported_model(spark, tiny, new):
    got = export.export_web_model(spark, tiny).orderBy("row_no").collect()
    rows = brute.corpus(new.cleaned, 60000)
    vocab, _ = brute.fit(list(new.soups), list(new.soups.values()), 30000)
    place = dict(zip(vocab.term, vocab.term_id))
    assert [(r.row_no, r.id, r.title) for r in got] == [(n, int(r.id), r.title) for n, r in enumerate(rows.itertuples())]
    for r in got:
        want = sorted((place[t], w) for t, w in new.weights[r.id].items())
        assert r.term_ids == [t for t, _ in want] and r.weights == pytest.approx([w for _, w in want])


def test_index_file_matches_by_position(spark, scratch_dir):
    """Titles with quotes, line breaks and outer white space, made up for the test, as another program reads them."""
    titles = ['say "no"', "two\nlines", " padded\t", "a,b", None, "same", "same"]
    items = spark.createDataFrame(
        [(i, t, None if i % 2 else f"/{i}.jpg", None if i == 3 else 9.5 - i // 2, i) for i, t in enumerate(titles)],
        "id long, title string, poster_path string, popularity double, row_ord long").repartition(3)
    weights = spark.createDataFrame([(0, "b", 1, 0.6), (0, "a", 0, 0.8), (5, "b", 1, 1.0)], "id long, term string, term_id int, weight double")
    vocab = spark.createDataFrame([("b", 1, 2.0), ("a", 0, 1.5)], "term string, term_id int, idf double")
    path = os.path.join(scratch_dir, "export")
    rows = export.export_model(Model(scratch_dir, DEPLOYED, items, vocab, weights, vocab), path).orderBy("row_no").collect()
    assert [r.id for r in rows] == [0, 1, 2, 4, 5, 6, 3]
    assert (rows[0].term_ids, rows[0].weights, rows[1].term_ids) == ([0, 1], [0.8, 0.6], [])
    files = [f for f in os.listdir(os.path.join(path, "index")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, "index", files[0]), newline="", encoding="utf-8") as f:
        records = list(csv.reader(f))
    assert records[0] == ["id", "title", "poster_path", "popularity"]
    assert [(int(r[0]), r[1] or None) for r in records[1:]] == [(r.id, r.title) for r in rows]
    # A second index file shifts all later records.
    with open(os.path.join(path, "index", "part-99999.csv"), "w") as f:
        f.write("id,title,poster_path,popularity\n77,late,,\n")
    with pytest.raises(export.MismatchError):
        export.check_export(spark, path)


def test_titles_of_the_same_words_are_searched_once(spark, tiny, monkeypatch):
    asked = []
    search = jobs.sim.nearest_to_vectors

    def counted(vectors, queries, *rest):
        asked.append((queries.count(), jobs.sim.equal_vectors(vectors).select("first_id").distinct().count()))
        return search(vectors, queries, *rest)

    monkeypatch.setattr(jobs.sim, "nearest_to_vectors", counted)
    found = jobs.search_by_text(spark, tiny)
    ((searched, distinct),) = asked
    assert searched == distinct < found.select("query").distinct().count()


def test_response_files_are_compressed(spark, tiny):
    files = jobs.results_json(spark, tiny).inputFiles()
    assert files and all(name.endswith(".json.gz") for name in files)
