"""Secret scan with multipart credential linking, all in DataFrame operations.

Three kinds are reported wherever they stand: assignments of a value to a secret's name (assign),
access identifiers (access) and long hexadecimal runs (hex).  A bare key or a host name proves nothing
by itself.  A usable credential has complementary parts: who (an identifier), with what (a key or an
assigned value) and where (an endpoint).  So weak candidates, kinds key and endpoint, are reported only
within ``SCOPE`` characters of a part that says something else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.llm.storage import saved

SCOPE = 200
MASK = "[SECRET]"
#: Kind, pattern, group whose length counts, least length; in the order in which ties are listed.
STRONG = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
WEAK = [
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", 0, 40),
    # Names have at most 127 labels of at most 63 characters; starting only at a name's beginning keeps the
    # time in proportion to the text, whatever it holds.
    ("endpoint", r"(?<![a-z0-9.-])(?:https?://)?(?:[a-z0-9-]{1,63}\.){1,126}(?:com|net|org|io|cloud)\b", 0, 4),
]
KINDS = [kind for kind, *_ in [*STRONG, *WEAK]]
#: What each linked kind tells of a credential.
ROLES = {"access": "who", "assign": "what", "key": "what", "endpoint": "where"}


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Per match: characters since the previous one, its length and that of ``group``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = [F.transform(x, F.length) for x in (F.split(text, pattern, -1), whole, value)]
    return F.when(F.regexp_like(text, F.lit(pattern)), F.arrays_zip(
        lengths[0].alias("gap"), lengths[1].alias("size"), lengths[2].alias("value")))


def _spans(found: DataFrame, kinds: list[tuple[str, str, int, int]]) -> DataFrame:
    """row, kind (its place in ``KINDS``), start and end of each match that is long enough."""
    each = None
    for kind, _, _, least in kinds:
        one = found.where(F.col(kind).isNotNull()).select(
            "row", F.lit(KINDS.index(kind)).alias("kind"), F.lit(least).alias("least"),
            F.posexplode(kind).alias("at", "m")).select("row", "kind", "least", "at", "m.*")
        each = one if each is None else each.unionByName(one)
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far)
    return each.withColumn("end", end).where("size IS NOT NULL AND value >= least").select(
        "row", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def _linked(weak: DataFrame, strong: DataFrame) -> DataFrame:
    """Weak spans within ``SCOPE`` of a part with another role: an interval join by bins of that width.

    Spans of one kind don't overlap, so a bin holds a bounded number of them."""
    bins = lambda margin: F.explode(F.sequence(F.floor((F.col("start") - margin) / SCOPE), F.floor((F.col("end") + margin) / SCOPE)))
    role = F.get(F.array(*[F.lit(ROLES.get(kind)) for kind in KINDS]), F.col("kind"))
    scopes = strong.unionByName(weak).where(role.isNotNull()).select(
        "row", role.alias("other"), (F.col("start") - SCOPE).alias("low"), (F.col("end") + SCOPE).alias("high"),
        bins(SCOPE).alias("bin"))
    return weak.withColumn("role", role).withColumn("bin", bins(0)).join(scopes, ["row", "bin"]).where(
        "role != other AND start < high AND end > low").select("row", "kind", "start", "end").distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every row of ``docs`` (doc_id, text), as one row each.

    doc_id, n_assign, n_access, n_hex, base_sha256 (of the written spans of these kinds), spans (all,
    written kind:start:end and joined by commas), text_key (xxhash64 of the text) and found (all
    spans as structs start, kind, end).  Positions count characters; ends are exclusive.  A null text
    has none.  Rows that repeat a doc_id are scanned separately.  Other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_key"),
        *[_matches(F.col("text"), pattern, group).alias(kind) for kind, pattern, group, _ in [*STRONG, *WEAK]])
    found = saved(scanned, "secret-matches")
    strong = _spans(found, STRONG)
    spans = strong.unionByName(_linked(_spans(found, WEAK), strong))
    per_row = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("found", lambda s: s["kind"] < len(STRONG))
    count = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (
        found.select("row", "doc_id", "text_key").join(per_row, "row", "left")
        .withColumn("found", F.coalesce("found", empty))
        .select("doc_id", *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(STRONG)],
                F.sha2(F.array_join(F.transform(base, written), ","), 256).alias("base_sha256"),
                F.array_join(F.transform("found", written), ",").alias("spans"), "text_key", "found")
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; overlapping ones by a single mask.

    Other columns stay as they are.  A null text stays null."""
    spans = find_secrets(docs).where(F.size("found") > 0).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "found").dropDuplicates(["_doc", "_key"])
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    step = lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["parts"]).otherwise(F.concat(a["parts"], F.array(
            F.substring(docs["text"], (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit(MASK),
        ))).alias("parts"))
    masked = F.aggregate(spans["found"], state, step, lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(docs["text"], (a["at"] + 1).cast("int"), F.length(docs["text"]))))
    joined = docs.join(spans, (docs["doc_id"] == spans["_doc"]) & (F.xxhash64(docs["text"]) == spans["_key"]), "left")
    text = F.when(spans["found"].isNull(), docs["text"]).otherwise(masked).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])
