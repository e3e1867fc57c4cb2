"""Request log handling: repeated deliveries, title lookup and error texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import MISSING_TITLE_ERROR, Preset
from simrec.functions import strip_title


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id: title and requested_at of its first delivery, the first
    arrival, the number of deliveries and the delay from sending to first arrival in
    microseconds.  Partial aggregation folds a much-repeated id before the shuffle."""
    first = F.min(F.struct("received_at", "title", "requested_at"))
    agg = log.groupBy("request_id").agg(first.alias("f"), F.count("*").alias("n_deliveries"))
    return agg.select(
        "request_id",
        F.col("f.title").alias("title"),
        F.col("f.requested_at").alias("requested_at"),
        F.col("f.received_at").alias("first_received_at"),
        "n_deliveries",
        (F.unix_micros("f.received_at") - F.unix_micros("f.requested_at")).alias("delay_us"),
    )


def one_per_request(log: DataFrame) -> DataFrame:
    """request_id, title: each request once, with the title of its first delivery."""
    return distinct_requests(log).select("request_id", "title")


def title_index(items: DataFrame, preset: Preset) -> DataFrame:
    """title, id: the one item a request for each exact title resolves to.

    deployed: the most popular item (missing popularity last), ties by smaller id.
    staged:   the item with the smallest row_ord (earliest in the catalog file).
    An aggregate over a struct key keeps map-side combine, so a title shared by a large
    share of the items never lands whole in one task."""
    if preset.seed_by_popularity:
        key = F.struct(
            F.col("popularity").isNull().alias("k0"),
            (-F.col("popularity")).alias("k1"),
            F.col("id").alias("id"),
        )
    else:
        key = F.struct(F.col("row_ord").alias("k0"), F.col("id").alias("id"))
    return (
        items.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.min(key).alias("k"))
        .select("title", F.col("k.id").alias("id"))
    )


def lookup_key(preset: Preset, title_col: str = "title"):
    """The string a request's title is matched with: verbatim, or stripped for staged."""
    c = F.col(title_col)
    return strip_title(c) if preset.strip_query else c


def resolve(requests: DataFrame, index: DataFrame, preset: Preset) -> DataFrame:
    """request_id, title, seed: the resolved item per request, null when unresolved.

    Null and empty titles never resolve.  The index has one row per indexed title, so the
    planner can broadcast it when the model is small and falls back to a shuffle join (with
    adaptive skew splitting for a trending title) when it is not."""
    keyed = requests.select("request_id", "title", lookup_key(preset).alias("_key"))
    idx = index.select(F.col("title").alias("_key"), F.col("id").alias("seed"))
    valid = F.col("title").isNotNull() & (F.col("title") != "")
    return keyed.join(idx, "_key", "left").select(
        "request_id", "title", F.when(valid, F.col("seed")).alias("seed")
    )


def request_errors(resolved: DataFrame, preset: Preset) -> DataFrame:
    """request_id, error for every request that gets no results."""
    missing = F.col("title").isNull() | (F.col("title") == "")
    error = F.when(missing, F.lit(MISSING_TITLE_ERROR)).otherwise(preset.not_found_error(F.col("title")))
    return resolved.where(F.col("seed").isNull()).select("request_id", error.alias("error"))


def _folded(c):
    return F.lower(strip_title(F.col(c)))


def near_miss_titles(requests: DataFrame, items: DataFrame, preset: Preset) -> DataFrame:
    """Unresolved requested titles that match an indexed title once case and surrounding
    white space are ignored.

    requested_title, n_requests, suggested_title, suggested_id: one row per unresolved title
    string and matching indexed title; the suggestion's id is the item a request for the
    suggested title resolves to.  Requests are first reduced to one row per distinct title
    (map-side combined), so a trending title costs one row in the join."""
    index = title_index(items, preset)
    resolved = resolve(requests, index, preset)
    unresolved = (
        resolved.where(F.col("seed").isNull() & F.col("title").isNotNull() & (F.col("title") != ""))
        .groupBy("title").agg(F.count("*").alias("n_requests"))
    )
    keyed_index = index.select(
        _folded("title").alias("_fold"), F.col("title").alias("suggested_title"),
        F.col("id").alias("suggested_id"))
    return (
        unresolved.where(_folded("title") != "")
        .select(F.col("title").alias("requested_title"), "n_requests", _folded("title").alias("_fold"))
        .join(keyed_index, "_fold")
        .drop("_fold")
    )


def completions(titles: DataFrame, requests: DataFrame, top: int = 10) -> DataFrame:
    """typed, rank, title, n_requests: the most requested titles that begin with each text a user may type.

    ``titles`` has distinct titles, ``requests`` one row per request.  Case and white space before a title
    don't count.  Equally requested titles are in code-point order.  A short text matches a large share of
    all titles, so every task keeps only its best ones before the shuffle."""
    asked = requests.groupBy("title").agg(F.count("*").alias("n_requests"))
    form = F.lower(F.regexp_replace("title", r"^\p{IsWhite_Space}+", ""))
    forms = titles.select("title", form.alias("form")).join(asked, "title", "left").where("form != ''").select(
        "title", "form", F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"))
    typed = forms.select("*", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("length")).select(
        F.col("form").substr(F.lit(1), F.col("length")).alias("typed"), "title", "n_requests")
    order = Window.partitionBy("typed").orderBy(F.desc("n_requests"), "title")
    return typed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "typed", "rank", "title", "n_requests")


def latency_report(log: DataFrame) -> DataFrame:
    """Per hour of day of sending (UTC): requests, deliveries, repeated deliveries and the
    50th, 95th and 100th percentile of the delay from sending to first arrival (ms)."""
    per_request = distinct_requests(log)
    delay_ms = F.col("delay_us") / F.lit(1000.0)
    return (
        per_request.groupBy(F.pmod(F.floor(F.unix_seconds("requested_at") / 3600), F.lit(24)).cast("int").alias("hour"))
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("n_deliveries").cast("long").alias("n_deliveries"),
            F.sum(F.when(F.col("n_deliveries") > 1, 1).otherwise(0)).cast("long").alias("n_redelivered"),
            F.percentile_approx(delay_ms, 0.5, 10000).alias("p50_delay_ms"),
            F.percentile_approx(delay_ms, 0.95, 10000).alias("p95_delay_ms"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )


def daily_demand(log: DataFrame, items: DataFrame, ranks: DataFrame, preset: Preset) -> DataFrame:
    """day, title, seed_id, n_requests, day_share, popularity_rank per day and resolved title.

    Requests are counted once per request id and first reduced to one row per (day, title),
    so the title lookup and the rank join see one row per distinct pair rather than one per
    request.  ``ranks`` holds (id, popularity_rank) of the indexed items."""
    per_request = distinct_requests(log).select(
        F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int")).alias("day"), "title")
    counts = per_request.groupBy("day", "title").agg(F.count("*").alias("n_requests"))
    day_totals = counts.groupBy("day").agg(F.sum("n_requests").alias("_day_total"))
    keyed = counts.where(F.col("title").isNotNull() & (F.col("title") != "")).select(
        "day", "title", "n_requests", lookup_key(preset).alias("_key"))
    idx = title_index(items, preset).select(F.col("title").alias("_key"), F.col("id").alias("seed_id"))
    return (
        keyed.join(idx, "_key")
        .join(day_totals, "day")
        .join(ranks.select(F.col("id").alias("seed_id"), "popularity_rank"), "seed_id", "left")
        .select("day", "title", "seed_id", F.col("n_requests").cast("long"),
                (F.col("n_requests") / F.col("_day_total")).alias("day_share"),
                "popularity_rank")
    )
