"""Runnable jobs over a folder holding the raw tables.

Each function takes a SparkSession and the folder that holds ``movie_catalog``,
``title_requests`` and ``movie_soups`` as Parquet, runs one job, writes the tables the job is
meant to leave behind under the session's work folder (see ``simrec.session``) and returns
its main result as a DataFrame.  Every run writes new folders; earlier runs are left as they
are, and the returned DataFrames read the new ones.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.config import DEPLOYED, ENGLISH_STOP_WORDS, STAGED, Preset
from simrec.functions import movie_link, poster_url
from simrec.operators import catalog as cat
from simrec.operators import graph
from simrec.operators import requests as rq
from simrec.operators import similarity as sim
from simrec.operators import soup as sp
from simrec.operators import tfidf
from simrec.plans import register, serve
from simrec.plans.model import Model, build_from_cleaned, build_model, deployed_corpus, items_of, vectorize_soups
from simrec.session import job_dir
from simrec.sources import csv as csv_io
from simrec.sources.tables import fresh_dir, read_catalog, read_requests, read_soups, write_and_count, write_and_read

log = logging.getLogger(__name__)

NEAR_DUPLICATE_THRESHOLD = 0.99
TOP_TERMS = 5
EXPLAIN_TERMS = 3


# ---------------------------------------------------------------- helpers


def _model(spark: SparkSession, folder: str, job: str, preset: Preset) -> Model:
    return build_model(spark, read_catalog(spark, folder), preset,
                       fresh_dir(job_dir(spark, job, folder), f"model_{preset.name}"))


def _released(spark: SparkSession, folder: str, job: str, preset: Preset) -> Model:
    """A new model that replaces the folder's current one for ``recommend_stored``."""
    model = _model(spark, folder, job, preset)
    register.record(spark, register.of_folder(spark, folder), preset.name, model.path)
    return model


def _publish(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Write a table and make it the folder's current one of that name, in place of any earlier one."""
    path = _out(spark, folder, name, name)
    written = write_and_read(df, path)
    register.record(spark, register.of_folder(spark, folder), name, path)
    return written


def _current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The folder's current table of that name; LookupError if no run has left one."""
    return spark.read.parquet(register.live_path(spark, register.of_folder(spark, folder), name))


def _out(spark: SparkSession, folder: str, job: str, table: str) -> str:
    """A new path for one output table of one run of a job."""
    return os.path.join(fresh_dir(job_dir(spark, job, folder)), table)


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_catalog(read_catalog(spark, folder))


def _written_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned catalog, written once for the jobs that read it several times."""
    return write_and_read(_cleaned(spark, folder), _out(spark, folder, "cleaned_catalog", "cleaned"))


def _corpus_rows(spark: SparkSession, folder: str, preset: Preset = DEPLOYED) -> DataFrame:
    return deployed_corpus(_written_cleaned(spark, folder), preset)


def _deployed_soups(spark: SparkSession, folder: str) -> DataFrame:
    return sp.with_soup(_corpus_rows(spark, folder), DEPLOYED.soup_order).select("id", "soup")


def _all_neighbours(model: Model, path: str, k: int) -> DataFrame:
    nn = sim.nearest_neighbours(model.weights, model.item_ids, k)
    return write_and_read(nn, path)


# ---------------------------------------------------------------- catalog


def na_markers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw catalog with missing-value markers and NaN popularity turned into nulls."""
    return cat.apply_na_markers(read_catalog(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with both a title and an overview, before de-duplication."""
    return cat.drop_incomplete(read_catalog(spark, folder))


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per movie id, earliest complete line kept; becomes the current ``cleaned`` table."""
    return _publish(spark, folder, "cleaned", _cleaned(spark, folder))


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line cleaning drops, with its reason; written as the quarantine table."""
    rejects = cat.catalog_rejects(read_catalog(spark, folder))
    return write_and_read(rejects, _out(spark, folder, "catalog_rejects", "quarantine"))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on several raw lines, their distinct variants and the line cleaning keeps."""
    return cat.duplicate_ids(read_catalog(spark, folder))


def top_popular(spark: SparkSession, folder: str, n: int = DEPLOYED.row_cap) -> DataFrame:
    """The n most popular cleaned movies with their popularity rank."""
    return cat.top_popular(_written_cleaned(spark, folder), n)


def stage_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned catalog after a hand-off through CSV files, as the staged steps pass it."""
    path = _out(spark, folder, "stage_roundtrip", "cleaned_csv")
    csv_io.write_catalog_csv(_cleaned(spark, folder), path)
    return csv_io.read_catalog_csv(spark, path, apply_markers=False)


def stage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts after each build stage of both presets, taken while the tables are written."""
    raw = read_catalog(spark, folder)
    run = fresh_dir(job_dir(spark, "stage_stats", folder))
    cleaned, n_cleaned = write_and_count(cat.clean_catalog(raw), os.path.join(run, "cleaned"))
    built = {p.name: build_from_cleaned(spark, cleaned, p, os.path.join(run, f"model_{p.name}")).params.first()
             for p in (DEPLOYED, STAGED)}
    n_cols = len([c for c in raw.columns if c != "row_ord"])
    deployed, staged = built[DEPLOYED.name], built[STAGED.name]
    rows = [
        ("raw", raw.count(), n_cols),  # from the files' footers
        ("cleaned", n_cleaned, n_cols),
        ("capped", deployed["n_items"], n_cols - 1),  # the deployed build does not read original_language
        ("soup", staged["n_items"], 5),
        ("matrix_deployed", deployed["n_items"], deployed["vocab_size"]),
        ("matrix_staged", staged["n_items"], staged["vocab_size"]),
    ]
    return spark.createDataFrame(rows, "stage string, n_rows bigint, n_cols bigint")


# ---------------------------------------------------------------- text features


def parse_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded genre and keyword tag lists of every cleaned movie."""
    return sp.parse_tags(_cleaned(spark, folder))


def tag_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Tag cells with text that yields no tags."""
    return sp.tag_parse_failures(_cleaned(spark, folder))


def soup_deployed(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed soups (overview, genres, keywords) of every cleaned movie, no cap."""
    return sp.with_soup(_cleaned(spark, folder), DEPLOYED.soup_order).select("id", "soup")


def make_soup_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged soup table of every cleaned movie; becomes the current ``soups`` table."""
    return _publish(spark, folder, "soups", sp.soup_table(_cleaned(spark, folder), STAGED.soup_order))


def soup_from_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Staged soups of the current ``cleaned`` table, as clean_catalog last left it; become the current ``soups``."""
    return _publish(spark, folder, "soups", sp.soup_table(_current(spark, folder, "cleaned"), STAGED.soup_order))


def vectorize_current(spark: SparkSession, folder: str) -> DataFrame:
    """Staged vectorizing of the current ``soups`` table; the model becomes the current staged one."""
    path = fresh_dir(job_dir(spark, "vectorize_current", folder), "model_staged")
    model = vectorize_soups(spark, _current(spark, folder, "soups"), STAGED, path)
    register.record(spark, register.of_folder(spark, folder), STAGED.name, path)
    return model.weights.select("id", "term", "weight")


def build_model_by_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The staged build as three separate steps, each reading the current table that the last one left."""
    clean_catalog(spark, folder)
    soup_from_cleaned(spark, folder)
    return vectorize_current(spark, folder)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of each deployed corpus soup, before stop-word removal."""
    return tfidf.tokens(_deployed_soups(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each deployed corpus soup without English stop words."""
    return tfidf.terms(_deployed_soups(spark, folder), stop_words=ENGLISH_STOP_WORDS)


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term frequency per deployed corpus item and term, before the vocabulary cap."""
    return tfidf.term_counts(_deployed_soups(spark, folder))


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus count and document count of every deployed corpus term."""
    return tfidf.term_stats(tfidf.term_counts(_deployed_soups(spark, folder)))


# ---------------------------------------------------------------- models


def build_model_deployed(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed model build; returns the weights (id, term, weight)."""
    return _released(spark, folder, "build_model_deployed", DEPLOYED).weights.select("id", "term", "weight")


def build_model_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged model build over every cleaned movie; returns the weights."""
    return _released(spark, folder, "build_model_staged", STAGED).weights.select("id", "term", "weight")


def vectorize_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged vectorizing of an existing soup table; returns the weights."""
    path = _out(spark, folder, "vectorize_staged", "model_staged")
    return vectorize_soups(spark, read_soups(spark, folder), STAGED, path).weights.select(
        "id", "term", "weight")


def item_index(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed item index, written as the ``items`` table."""
    items = items_of(_corpus_rows(spark, folder))
    return write_and_read(items, _out(spark, folder, "item_index", "items"))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed model's vocabulary."""
    return _model(spark, folder, "vocabulary", DEPLOYED).vocab


def model_params(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters of both presets' models, as read back from their written tables.

    The counts are taken from the tables read back and checked against the params row
    written at build time, so a partial or stale model is caught before it is served."""
    out = []
    for preset in (DEPLOYED, STAGED):
        built = _model(spark, folder, "model_params", preset)
        m = Model.load(spark, built.path)
        row = (preset.name, m.items.count(), m.vocab.count(), preset.max_features,
               preset.row_cap, len(ENGLISH_STOP_WORDS), m.weights.count())
        stored = m.params.first()
        if tuple(stored) != row:
            raise RuntimeError(f"model at {built.path} does not match its params: {tuple(stored)} != {row}")
        out.append(row)
    return spark.createDataFrame(
        out,
        "preset string, n_items bigint, vocab_size bigint, max_features int, row_cap int, "
        "stop_words int, n_weights bigint",
    )


def zero_vector_items(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed movies whose vector is empty, with their token count."""
    m = _model(spark, folder, "zero_vector_items", DEPLOYED)
    empty = m.items.join(m.weights.select("id"), "id", "left_anti").select("id", "title")
    corpus = spark.read.parquet(os.path.join(m.path, "corpus")).join(empty, "id", "left_semi")
    toks = tfidf.tokens(sp.with_soup(corpus, DEPLOYED.soup_order).select("id", "soup"))
    return empty.join(toks, "id").select("id", "title", F.size("tokens").cast("int").alias("n_tokens"))


def top_terms_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The five heaviest terms of each indexed movie's vector."""
    w = _model(spark, folder, "top_terms_per_item", DEPLOYED).weights
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("weight").desc(), F.col("term").asc()))
    return (w.select("id", rank.cast("int").alias("term_rank"), "term", "weight")
            .where(F.col("term_rank") <= TOP_TERMS))


# ---------------------------------------------------------------- titles and requests


def title_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each indexed title and the item a request for it resolves to."""
    return rq.title_index(items_of(_corpus_rows(spark, folder)), DEPLOYED)


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several indexed movies and the one a request resolves to."""
    items = items_of(_corpus_rows(spark, folder))
    shared = (items.where(F.col("title").isNotNull()).groupBy("title")
              .agg(F.count("*").alias("n_items")).where(F.col("n_items") >= 2))
    seeds = rq.title_index(items, DEPLOYED).withColumnRenamed("id", "seed_id")
    return shared.join(seeds, "title").select("title", "n_items", "seed_id")


def item_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Poster address and detail link of every indexed movie."""
    items = items_of(_corpus_rows(spark, folder))
    return items.select("id", "title", poster_url("poster_path").alias("poster"),
                        movie_link("id").alias("link"))


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request id with its delivery count and first arrival."""
    return rq.distinct_requests(read_requests(spark, folder))


def resolve_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Seed of each request under both presets (null when unresolved)."""
    cleaned = _written_cleaned(spark, folder)
    reqs = rq.one_per_request(read_requests(spark, folder))
    dep_items = items_of(deployed_corpus(cleaned, DEPLOYED))
    stg_items = items_of(cleaned)
    dep = rq.resolve(reqs, rq.title_index(dep_items, DEPLOYED), DEPLOYED)
    stg = rq.resolve(reqs, rq.title_index(stg_items, STAGED), STAGED)
    return dep.select("request_id", F.col("seed").alias("seed_deployed")).join(
        stg.select("request_id", F.col("seed").alias("seed_staged")), "request_id")


def requested_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per requested title string and how the deployed model answers it."""
    reqs = rq.one_per_request(read_requests(spark, folder))
    items = items_of(_corpus_rows(spark, folder))
    resolved = rq.resolve(reqs, rq.title_index(items, DEPLOYED), DEPLOYED)
    outcome = (F.when(F.col("title").isNull() | (F.col("title") == ""), "missing")
               .when(F.col("seed").isNotNull(), "resolved").otherwise("not_found"))
    return (resolved.groupBy("title")
            .agg(F.count("*").alias("n_requests"), F.first(outcome).alias("outcome")))


def near_miss_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved requested titles that match an indexed title up to case and white space."""
    reqs = rq.one_per_request(read_requests(spark, folder))
    return rq.near_miss_titles(reqs, items_of(_corpus_rows(spark, folder)), DEPLOYED)


def complete_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested titles for everything a user may have typed so far; written as ``completions``."""
    reqs = rq.one_per_request(read_requests(spark, folder))
    titles = rq.title_index(items_of(_corpus_rows(spark, folder)), DEPLOYED).select("title")
    return write_and_read(rq.completions(titles, reqs), _out(spark, folder, "complete_titles", "completions"))


def title_popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand per catalog title next to its popularity rank, titles beyond the cap included."""
    cleaned = _written_cleaned(spark, folder)
    ranks = cat.top_popular(cleaned, None)
    return rq.daily_demand(read_requests(spark, folder), items_of(cleaned), ranks, DEPLOYED)


def request_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly request volume, redeliveries and delay percentiles of the request log."""
    return rq.latency_report(read_requests(spark, folder))


def request_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Requests the deployed recommender rejects, with their error text."""
    items = items_of(_corpus_rows(spark, folder))
    reqs = rq.one_per_request(read_requests(spark, folder))
    resolved = rq.resolve(reqs, rq.title_index(items, DEPLOYED), DEPLOYED)
    return rq.request_errors(resolved, DEPLOYED)


def request_errors_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Requests the staged recommender rejects, with its error text."""
    cleaned = _cleaned(spark, folder)
    reqs = rq.one_per_request(read_requests(spark, folder))
    resolved = rq.resolve(reqs, rq.title_index(items_of(cleaned), STAGED), STAGED)
    return rq.request_errors(resolved, STAGED)


def seed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vectors of every seed the logged requests resolve to."""
    m = _model(spark, folder, "seed_vectors", DEPLOYED)
    reqs = rq.one_per_request(read_requests(spark, folder))
    seeds = (rq.resolve(reqs, rq.title_index(m.items, DEPLOYED), DEPLOYED)
             .where(F.col("seed").isNotNull()).select(F.col("seed").alias("query_id")).distinct())
    return sim.seed_vectors(m.weights, seeds)


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every requested seed against every item it shares a term with."""
    m = _model(spark, folder, "cosine_scores", DEPLOYED)
    reqs = rq.one_per_request(read_requests(spark, folder))
    seeds = (rq.resolve(reqs, rq.title_index(m.items, DEPLOYED), DEPLOYED)
             .where(F.col("seed").isNotNull()).select(F.col("seed").alias("query_id")).distinct())
    return sim.shared_term_scores(m.weights, seeds, n_items=m.items.count())


# ---------------------------------------------------------------- recommending


def _title_parameter(model: Model) -> str:
    """Default title to recommend for: the model's most popular item."""
    return (model.items.where(F.col("title").isNotNull())
            .orderBy(*cat.popularity_order()).select("title").first()[0])


def _single(spark: SparkSession, folder: str, job: str, m: Model, title, top_n: int | None) -> DataFrame:
    t = _title_parameter(m) if title is ... else title
    ans = serve.answer_title(m, t, top_n)
    errors = write_and_read(ans.errors, _out(spark, folder, job, "errors"))
    for row in errors.collect():
        log.warning("%s", row["error"])
    return ans.results


def recommend_cards(spark: SparkSession, folder: str, title=..., top_n: int | None = None) -> DataFrame:
    """Ten movies most like one title, as display cards (deployed preset).

    Without ``title`` the most popular indexed title is used.  An unresolved or empty title
    gives no rows; its error text is logged and written as the ``errors`` table."""
    return _single(spark, folder, "recommend_cards", _model(spark, folder, "recommend_cards", DEPLOYED), title, top_n)


def recommend_details(spark: SparkSession, folder: str, title=..., top_n: int | None = None) -> DataFrame:
    """Ten movies most like one title, as detail records (staged preset)."""
    return _single(spark, folder, "recommend_details", _model(spark, folder, "recommend_details", STAGED), title, top_n)


def recommend_stored(spark: SparkSession, folder: str, title=..., top_n: int | None = None,
                     preset: str = DEPLOYED.name) -> DataFrame:
    """Movies most like one title, from the folder's current stored model, without building one.

    The current model is the last one that a build_model job finished for this folder."""
    path = register.live_path(spark, register.of_folder(spark, folder), preset)
    return _single(spark, folder, "recommend_stored", Model.load(spark, path), title, top_n)


def search_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose texts match the words of requested titles that the catalog does not know.

    Titles of the same words have the same results, so each such set of words is searched once."""
    m = _model(spark, folder, "search_by_text", DEPLOYED)
    titles = read_requests(spark, folder).select("title").where("title != ''").distinct()
    unknown = titles.join(m.items.select("title"), "title", "left_anti")
    # Written before use, as the numbers would change if the rows were computed again.
    queries = write_and_read(unknown.select(F.monotonically_increasing_id().alias("id"), "title"),
                             _out(spark, folder, "search_by_text", "queries"))
    run = fresh_dir(job_dir(spark, "search_by_text", folder))
    vectors = write_and_read(tfidf.weights(tfidf.term_counts(queries, "title"), m.vocab), os.path.join(run, "vectors"))
    same = write_and_read(sim.equal_vectors(vectors), os.path.join(run, "equal"))
    asked = same.where("id = first_id").select(F.col("id").alias("query_id"))
    distinct = vectors.join(asked.withColumnRenamed("query_id", "id"), "id", "left_semi")
    found = sim.nearest_to_vectors(distinct, asked, m.weights, m.item_ids, DEPLOYED.top_n).where("score > 0")
    titled = same.join(queries, "id").select(F.col("first_id").alias("query_id"), F.col("title").alias("query"))
    return (found.join(m.items.select("id", "title"), "id").join(titled, "query_id")
            .select("query", "rank", "id", "title", "score"))


def suggest_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genres for movies without any, voted for by their most similar movies that have some."""
    m = _model(spark, folder, "suggest_genres", DEPLOYED)
    tags = write_and_read(
        sp.parse_tags(spark.read.parquet(os.path.join(m.path, "corpus"))).select("id", "genre_tags"),
        _out(spark, folder, "suggest_genres", "tags"))
    tagged = tags.where(F.size("genre_tags") > 0)
    vectors = m.weights.join(tags.where(F.size("genre_tags") == 0), "id", "left_semi")
    voters = sim.nearest_to_vectors(
        vectors, vectors.select(F.col("id").alias("query_id")).distinct(),
        m.weights.join(tagged, "id", "left_semi"), tagged.select("id"), DEPLOYED.top_n).where("score > 0")
    total = F.sum("score").over(Window.partitionBy("query_id"))
    votes = voters.withColumn("total", total).join(tagged, "id").select(
        "query_id", "score", "total", F.explode(F.array_distinct("genre_tags")).alias("genre"))
    support = votes.groupBy("query_id", "genre").agg(
        F.round(F.sum("score") / F.first("total"), 6).alias("support"))
    order = Window.partitionBy("query_id").orderBy(F.desc("support"), "genre")
    return support.select(F.col("query_id").alias("id"), F.row_number().over(order).alias("rank"), "genre", "support")


def _batch(spark: SparkSession, folder: str, job: str, preset: Preset) -> serve.Answers:
    m = _model(spark, folder, job, preset)
    ans = serve.answer(m, read_requests(spark, folder))
    results = write_and_read(ans.results, _out(spark, folder, job, "results"))
    errors = write_and_read(ans.errors, _out(spark, folder, job, "errors"))
    return serve.Answers(results=results, errors=errors)


def recommend_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Cards for every logged request (deployed); writes results and errors tables."""
    return _batch(spark, folder, "recommend_batch", DEPLOYED).results


def recommend_batch_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Detail records for every logged request (staged); writes results and errors tables."""
    return _batch(spark, folder, "recommend_batch_staged", STAGED).results


def results_json(spark: SparkSession, folder: str) -> DataFrame:
    """The endpoint's JSON response body per request; written as compressed JSON lines."""
    model = _model(spark, folder, "results_json", DEPLOYED)
    bodies = serve.response_bodies(serve.answer(model, read_requests(spark, folder)))
    path = _out(spark, folder, "results_json", "responses")
    bodies.write.mode("errorifexists").json(path, compression="gzip")
    return spark.read.schema("request_id long, body string").json(path)


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The three shared terms contributing most to each answered (seed, result) pair."""
    m = _model(spark, folder, "explain_scores", DEPLOYED)
    reqs = rq.one_per_request(read_requests(spark, folder))
    seeds = (rq.resolve(reqs, rq.title_index(m.items, DEPLOYED), DEPLOYED)
             .where(F.col("seed").isNotNull()).select(F.col("seed").alias("query_id")).distinct())
    nn = write_and_read(serve.neighbours_for(m, seeds),
                        _out(spark, folder, "explain_scores", "neighbours"))
    pairs = nn.select("query_id", "id").distinct()
    return sim.contributions(m.weights, pairs, EXPLAIN_TERMS)


# ---------------------------------------------------------------- neighbour tables


def all_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest movies of every deployed item; written as the neighbour table."""
    m = _model(spark, folder, "all_neighbours", DEPLOYED)
    return _all_neighbours(m, _out(spark, folder, "all_neighbours", "neighbours"), DEPLOYED.top_n)


def all_neighbours_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest movies of every cleaned movie under the staged preset."""
    m = _model(spark, folder, "all_neighbours_staged", STAGED)
    return _all_neighbours(m, _out(spark, folder, "all_neighbours_staged", "neighbours"), STAGED.top_n)


def soup_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest movies of every item of a model fitted on the staged soup table."""
    path = _out(spark, folder, "soup_neighbours", "model_staged")
    m = vectorize_soups(spark, read_soups(spark, folder), STAGED, path)
    return _all_neighbours(m, _out(spark, folder, "soup_neighbours", "neighbours"), STAGED.top_n)


def neighbour_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """How often each deployed item appears in other items' top-ten lists."""
    m = _model(spark, folder, "neighbour_in_degree", DEPLOYED)
    nn = _all_neighbours(m, _out(spark, folder, "neighbour_in_degree", "neighbours"), DEPLOYED.top_n)
    deg = nn.groupBy("id").agg(F.count("*").alias("in_degree"), F.min("rank").alias("best_rank"))
    return m.item_ids.join(deg, "id", "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.col("best_rank").cast("int"))


def title_answer_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The endpoint's answer for every resolvable title, keyed by the exact title."""
    m = _model(spark, folder, "title_answer_cache", DEPLOYED)
    nn = _all_neighbours(m, _out(spark, folder, "title_answer_cache", "neighbours"), DEPLOYED.top_n)
    idx = rq.title_index(m.items, DEPLOYED).withColumnRenamed("id", "query_id")
    card = serve.cards(m, nn)
    answers = idx.join(card.withColumnRenamed("title", "result_title"), "query_id").select(
        "title", "rank", "result_title", "poster", "link", "score")
    return write_and_read(answers, _out(spark, folder, "title_answer_cache", "answers"))


def neighbour_lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Answers for the logged requests read from a stored neighbour table and item index."""
    built = _model(spark, folder, "neighbour_lookup_batch", DEPLOYED)
    table = _out(spark, folder, "neighbour_lookup_batch", "neighbours")
    _all_neighbours(built, table, DEPLOYED.top_n)
    m = Model.load(spark, built.path)
    stored = spark.read.parquet(table)
    ans = serve.answer(m, read_requests(spark, folder), neighbours=stored)
    write_and_read(ans.errors, _out(spark, folder, "neighbour_lookup_batch", "errors"))
    return ans.results


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of deployed items whose vectors are practically identical (score >= 0.99)."""
    m = _model(spark, folder, "near_duplicate_pairs", DEPLOYED)
    return sim.pairs_above(m.weights, NEAR_DUPLICATE_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of deployed items linked transitively by near-identical vectors."""
    m = _model(spark, folder, "near_duplicate_groups", DEPLOYED)
    run = fresh_dir(job_dir(spark, "near_duplicate_groups", folder))
    same = write_and_read(sim.equal_vectors(m.weights), os.path.join(run, "equal"))
    distinct = m.weights.join(same.where("id = first_id"), "id", "left_semi")
    pairs = write_and_read(
        sim.pairs_above(distinct, NEAR_DUPLICATE_THRESHOLD).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")),
        os.path.join(run, "pairs"))
    # Each further item with an equal vector is one edge to the first of them.
    comp = graph.connected_components(
        pairs.unionByName(same.where("id != first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b"))))
    size = comp.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return comp.join(size, "group_id").select("id", "group_id", "group_size")
