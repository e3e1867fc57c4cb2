"""Jobs around a model release: is the stored model stale, what would a new one change, who answers when.

The stored model is built from ``earlier_catalog``, the current one from ``movie_catalog``."""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import DEPLOYED
from simrec.functions import parse_tag_cell
from simrec.operators import catalog as cat
from simrec.operators import requests as rq
from simrec.operators import similarity as sim
from simrec.operators import soup as sp
from simrec.operators import tfidf
from simrec.plans import jobs, register, serve
from simrec.plans.model import Model, build_model, deployed_corpus
from simrec.session import job_dir
from simrec.sources.tables import fresh_dir, read_catalog, read_requests, write_and_read

log = logging.getLogger(__name__)

REDEPLOYED_AT = datetime(2026, 6, 16, tzinfo=timezone.utc)
#: Share of a column's cells that a new dump may lose before an alarm.
MOST_LOST = 0.05
ALWAYS = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _stored(spark: SparkSession, folder: str, run: str, catalog: str) -> Model:
    """The deployed model of a catalog, as loaded from its written tables."""
    path = os.path.join(run, f"model_{catalog}")
    build_model(spark, read_catalog(spark, folder, catalog), DEPLOYED, path)
    return Model.load(spark, path)


def _texts(rows: DataFrame, side: str) -> DataFrame:
    """id, title and a digest of the soup, so that a comparison does not shuffle whole texts."""
    return sp.with_soup(rows, DEPLOYED.soup_order).select(
        "id", F.col("title").alias(f"{side}_title"), F.sha2("soup", 256).alias(f"{side}_text"))


def stale_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that are new, dropped or changed since the stored model was built.

    The counts of each status, unchanged ones included, are logged and written as ``summary``."""
    run = fresh_dir(job_dir(spark, "stale_model_check", folder))
    stored = _stored(spark, folder, run, "earlier_catalog")
    cleaned = write_and_read(cat.clean_catalog(read_catalog(spark, folder)), os.path.join(run, "cleaned"))
    old = _texts(spark.read.parquet(os.path.join(stored.path, "corpus")), "old")
    new = _texts(deployed_corpus(cleaned, DEPLOYED), "new")
    title_changed = ~F.col("old_title").eqNullSafe(F.col("new_title"))
    text_changed = ~F.col("old_text").eqNullSafe(F.col("new_text"))
    both = F.col("old_text").isNotNull() & F.col("new_text").isNotNull()
    status = (F.when(F.col("old_text").isNull(), "new").when(F.col("new_text").isNull(), "dropped")
              .when(title_changed | text_changed, "changed").otherwise("unchanged"))
    compared = write_and_read(old.join(new, "id", "full").select(
        "id", status.alias("status"), "old_title", "new_title",
        F.when(both, title_changed).alias("title_changed"), F.when(both, text_changed).alias("text_changed"),
    ), os.path.join(run, "compared"))
    counts = write_and_read(compared.groupBy("status").count(), os.path.join(run, "summary"))
    log.info("items by status: %s", {r["status"]: r["count"] for r in counts.collect()})
    return compared.where("status != 'unchanged'")


def serve_across_deploys(spark: SparkSession, folder: str, live_from: datetime = REDEPLOYED_AT,
                         top_n: int = DEPLOYED.top_n) -> DataFrame:
    """Answer each logged request from the stored model that was live when it arrived.

    The model of the earlier catalog is live until ``live_from``, then that of the current one.
    Rejected requests are written as the ``errors`` table."""
    run = fresh_dir(job_dir(spark, "serve_across_deploys", folder))
    records = os.path.join(run, "register")
    for name, catalog, since in (("old", "earlier_catalog", ALWAYS), ("new", "movie_catalog", live_from)):
        register.record(spark, records, name, _stored(spark, folder, run, catalog).path, since)
    results, errors = answer_from_releases(spark, records, read_requests(spark, folder), top_n)
    write_and_read(errors, os.path.join(run, "errors"))
    return write_and_read(results, os.path.join(run, "results"))


def answer_from_releases(spark: SparkSession, records: str, requests: DataFrame,
                         top_n: int = DEPLOYED.top_n) -> tuple[DataFrame, DataFrame]:
    """Results and errors of a request log, each request from the release live at its first arrival.

    Requests from before the first release have neither."""
    asked = rq.distinct_requests(requests)
    results, errors = [], []
    for release in register.releases(spark, records).selectExpr(
            "name", "path", "unix_micros(live_from) AS since", "unix_micros(live_until) AS until").collect():
        arrived = F.unix_micros("first_received_at")
        own = asked.where(arrived >= release["since"])
        if release["until"] is not None:
            own = own.where(arrived < release["until"])
        found = serve.answer_requests(Model.load(spark, release["path"]), own.select("request_id", "title"), top_n)
        name = F.lit(release["name"]).alias("model")
        results.append(found.results.select("request_id", name, "rank", "title", "poster", "link", "score"))
        errors.append(found.errors.select("request_id", name, "error"))
    return reduce(DataFrame.unionByName, results), reduce(DataFrame.unionByName, errors)


def _title_answers(model: Model, titles: DataFrame, side: str) -> DataFrame:
    """title, seed and the ids of its results for each of ``titles`` that the model resolves."""
    seeds = rq.title_index(model.items, model.preset).where("title != ''").join(titles, "title", "left_semi")
    seeds = write_and_read(seeds.withColumnRenamed("id", "query_id"), fresh_dir(model.path, "seeds"))
    ids = serve.neighbours_for(model, seeds).groupBy("query_id").agg(F.collect_list("id").alias("ids"))
    return seeds.join(ids, "query_id", "left").select(
        "title", F.col("query_id").alias(f"{side}_seed"),
        F.coalesce("ids", F.array().cast("array<bigint>")).alias(f"{side}_ids"))


def compare_model_answers(spark: SparkSession, folder: str) -> DataFrame:
    """How each requested title's answer changes from the live model to the candidate.

    The share of live results kept, weighted by requests, and the numbers of requests that lose or
    gain an answer are logged and written as ``summary``."""
    run = fresh_dir(job_dir(spark, "compare_model_answers", folder))
    asked = write_and_read(
        rq.one_per_request(read_requests(spark, folder)).groupBy("title").agg(F.count("*").alias("n_requests")),
        os.path.join(run, "titles"))
    live = _title_answers(_stored(spark, folder, run, "earlier_catalog"), asked, "live")
    candidate = _title_answers(_stored(spark, folder, run, "movie_catalog"), asked, "candidate")
    none = F.array().cast("array<bigint>")
    ids = {side: F.coalesce(f"{side}_ids", none) for side in ("live", "candidate")}
    compared = write_and_read(live.join(candidate, "title", "full").join(asked, "title").select(
        "title", "n_requests", "live_seed", "candidate_seed", F.size(ids["live"]).alias("live_results"),
        F.size(ids["candidate"]).alias("candidate_results"),
        F.size(F.array_intersect(ids["live"], ids["candidate"])).alias("kept")), os.path.join(run, "compared"))
    summary = write_and_read(compared.selectExpr(
        "sum(kept * n_requests) / nullif(sum(live_results * n_requests), 0) AS kept_share",
        "coalesce(sum(n_requests) FILTER (WHERE candidate_seed IS NULL), 0) AS requests_losing_answer",
        "coalesce(sum(n_requests) FILTER (WHERE live_seed IS NULL), 0) AS requests_gaining_answer",
    ), os.path.join(run, "summary"))
    log.info("candidate against live model: %s", summary.first().asDict())
    return compared


def fold_in_new_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations for movies added since the stored model was built, from its own vocabulary.

    Their vectors are written as ``weights``, in the form of the stored ones, which stay as they are."""
    run = fresh_dir(job_dir(spark, "fold_in_new_movies", folder))
    model = _stored(spark, folder, run, "earlier_catalog")
    known = spark.read.parquet(os.path.join(model.path, "cleaned")).select("id")
    added = write_and_read(
        cat.clean_catalog(read_catalog(spark, folder)).join(known, "id", "left_anti"), os.path.join(run, "added"))
    soups = sp.with_soup(added, DEPLOYED.soup_order).select("id", "soup")
    vectors = write_and_read(tfidf.weights(tfidf.term_counts(soups), model.vocab), os.path.join(run, "weights"))
    return sim.nearest_to_vectors(
        vectors, added.select(F.col("id").alias("query_id")), model.weights, model.item_ids, DEPLOYED.top_n)


class DumpAlarm(ValueError):
    """A catalog dump has far fewer usable cells than the one before it."""


def usable_shares(raw: DataFrame) -> dict[str, float]:
    """Share of a dump's rows whose cell is usable, for each column but row_ord.

    Missing-value markers and NaN are not usable, and neither are tag cells that yield no tag."""
    marked = cat.apply_na_markers(raw).drop("row_ord")
    usable = {c: F.size(parse_tag_cell(c)) > 0 if c in ("genres", "keywords") else F.col(c).isNotNull() for c in marked.columns}
    row = marked.agg(*[F.avg(usable[c].cast("int")).alias(c) for c in marked.columns]).first()
    if row["id"] is None:
        raise DumpAlarm("the catalog dump has no rows")
    return row.asDict()


def compare_dumps(before: DataFrame, now: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """column, usable_before, usable_now, alarm: whether more than ``most_lost`` of the cells became unusable."""
    old, new = usable_shares(before), usable_shares(now)
    return before.sparkSession.createDataFrame(
        [(c, old[c], new[c], old[c] - new[c] > most_lost) for c in old],
        "column string, usable_before double, usable_now double, alarm boolean")


def check_new_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Usable cells of the new catalog dump against those of the earlier one, with an alarm for big losses."""
    return compare_dumps(read_catalog(spark, folder, "earlier_catalog"), read_catalog(spark, folder))


def build_checked_model(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed model build for unattended runs: refuses a dump that raises an alarm (``DumpAlarm``)."""
    lost = [r["column"] for r in check_new_dump(spark, folder).where("alarm").collect()]
    if lost:
        raise DumpAlarm(f"no model built: too few usable cells in {', '.join(lost)}")
    return jobs.build_model_deployed(spark, folder)
