"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when they share at least 75 % of their distinct five-word shingles.  Shingles
are ordered from rare to frequent and each document indexes a prefix of that order: rare shingles
alone, frequent ones only in pairs.  The prefix is extended until its signatures outnumber the
shingles a linked partner may lack, so two linked documents always have a signature in common.

Frequent shingles are split into classes of bounded size before pairing.  x shingles of a class
give x - 1 towards the count: if a partner shares no pair of them, it lacks all but one.

Shingles that only copies of the same set hold count as lacking in every other one.  A pair whose
remaining shingles are too few for the overlap it needs is never formed.  Each set also has a bitmap in
which every remaining shingle flips one bit.  Bits that differ between two sets are shingles that only one
of them holds, which bounds the overlap again before any shingles are compared.

Groups of documents with a common signature are not expanded into all pairs.  One member of
each group is compared with the rest, links merge components, and only members of groups that
still span several components go on to more such members, so a group of copies costs about its size.  The first
member compared is the one whose shingles are the most frequent ones: the original of a group of
copies resembles them all, while two copies may differ in twice as many places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.llm.repeats import can_share, shared_shingles, similar_pairs
from simrec.llm.storage import saved
from simrec.llm.words import mix
from simrec.operators.graph import connected_components

PERCENT = 75
WORDS = 5
FREQUENT = 32
FIRST_PIVOTS = 1
_MAPS = ["map0", "map1"]
_SIGNATURES = pa.schema([("signature", pa.int64()), ("id", pa.int64()), ("n", pa.int32()),
                         ("shared", pa.int32()), ("central", pa.float32()), ("spare", pa.int32()),
                         *((m, pa.int64()) for m in _MAPS)])
_SIGNATURES_DDL = "signature long, id long, n int, shared int, central float, spare int, map0 long, map1 long"


def _prefix_signatures(n: int, level: int, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of one shingle set, comparable with those of sets of the same ``level``, and how
    many shingles it can share with a set that it meets there.

    A set that indexes frequent shingles has indexed all of its rare ones.  Two such sets that
    share a rare shingle meet at that one, so elsewhere only the frequent ones can be common."""
    lacking = n - -(-PERCENT * n // 100) - (n - len(tokens))
    frequent = counts >= FREQUENT
    classes = max(1, (1 << level) >> 4)
    kind = np.where(frequent, (tokens % np.uint64(classes)).astype(np.int64), -1)
    adds = np.ones(len(tokens), dtype=np.int64)
    where = np.flatnonzero(frequent)
    adds[where[np.unique(kind[where], return_index=True)[1]]] = 0
    end = int(np.searchsorted(np.cumsum(adds), lacking + 1)) + 1
    tokens, kind = tokens[:end], kind[:end]
    salt = np.uint64(level + 1)
    out = [mix(tokens[kind < 0] + (salt << np.uint64(50)))]
    for k in np.unique(kind[kind >= 0]):
        own = mix(np.sort(tokens[kind == k]))
        i, j = np.triu_indices(len(own), 1)
        out.append(mix(own[i] * np.uint64(3) + own[j] + salt))
    common = np.full(sum(map(len, out)), frequent.sum(), dtype=np.int32)
    common[:len(out[0])] = len(frequent)
    return np.concatenate(out), common


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for i, (doc, n) in enumerate(zip(ids, sizes)):
            tokens = batch.column(2)[i].values.to_numpy().view(np.uint64)
            counts = batch.column(3)[i].values.to_numpy()
            level = n.bit_length()
            own = [_prefix_signatures(n, level, tokens, counts)]
            if 100 * n >= PERCENT << level:
                own.append(_prefix_signatures(n, level + 1, tokens, counts))
            own, common = map(np.concatenate, zip(*own))
            own = own.view(np.int64)
            bit = tokens % np.uint64(64 * len(_MAPS))
            flips = np.uint64(1) << (bit & np.uint64(63))
            maps = [np.bitwise_xor.reduce(flips[bit >> np.uint64(6) == i]).view(np.int64) for i in range(len(_MAPS))]
            spare = (100 + PERCENT) * len(tokens) - 2 * PERCENT * n
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array(np.full(len(own), doc)),
                 pa.array(np.full(len(own), n, dtype=np.int32)),
                 pa.array(common),
                 pa.array(np.full(len(own), np.log(counts).sum() / n, dtype=np.float32)),
                 pa.array(np.full(len(own), spare, dtype=np.int32)),
                 *(pa.array(np.full(len(own), m)) for m in maps)],
                schema=_SIGNATURES)


def _can_link(other: Column) -> Column:
    """Whether the bounds on their overlap let a set link with ``other``.

    Two sets share at most half of what is left of their shingles once those in differing bits are taken
    off; ``spare`` is what a set adds to that bound beyond the overlap its size asks for."""
    differ = sum(F.bit_count(F.col(m).bitwiseXOR(other[m])) for m in _MAPS)
    return can_share(other, PERCENT) & (F.col("spare") + other["spare"] >= (100 + PERCENT) * differ)


def _links(sets: DataFrame) -> DataFrame | None:
    """id, label of every set with a partner: the smallest id of its component."""
    members = saved(sets.mapInArrow(_index, _SIGNATURES_DDL), "signatures")
    links, labels, compared, pivots = None, None, None, FIRST_PIVOTS
    while True:
        if labels is None:
            known = members.withColumn("label", F.col("id"))
        else:
            known = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        split = known.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        open_groups = saved(known.join(split.where("low < high").select("signature"), "signature", "left_semi"),
                            "open-groups")
        if open_groups.isEmpty():
            return labels
        first = F.desc("central") if labels is None else F.desc("label")
        order = Window.partitionBy("signature").orderBy(first, F.desc("id"))
        chosen = open_groups.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= pivots)
        listed = chosen.groupBy("signature").agg(F.collect_list(F.struct("id", "label", "n", "shared", "spare", *_MAPS)).alias("pivots"))
        fits = lambda p: (p["label"] != F.col("label")) & _can_link(p)
        pairs = (
            open_groups.join(listed, "signature")
            .select("id", F.transform(F.filter("pivots", fits), lambda p: p["id"]).alias("others"))
            .where(F.size("others") > 0)
            .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
            .select("id", F.explode("others").alias("other"))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        )
        pairs = saved(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        found = saved(similar_pairs(pairs, sets, PERCENT), "links")
        links = found if links is None else links.unionByName(found)
        # Without a new link every component stays as it was.
        if labels is None or not found.isEmpty():
            labels = connected_components(links).withColumnRenamed("group_id", "label")
        members = open_groups.join(chosen.select("signature", "id"), ["signature", "id"], "left_anti").drop("label")
        pivots *= 8


def near_duplicate_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach, the document's own without links.  A null
    or wordless text has no shingles and links with nothing; under five words, the word sequence is
    the only shingle.  Equal texts are one set throughout.  Rows that repeat a doc_id are judged by
    their own texts.  Other columns are ignored."""
    units = saved(shared_shingles(docs, WORDS, PERCENT), "shingle-sets")
    key = ["print1", "print2", "n"]
    first = units.where("n > 0").groupBy(key).agg(F.min("doc_id").alias("id"))
    candidates = units.where("tokens IS NOT NULL AND n > 2")
    elsewhere = F.size(F.filter("counts", lambda c: c > F.col("copies")))
    tail = lambda c: F.slice(c, F.size(c) - F.col("shared") + 1, F.col("shared")).alias(c)
    sets = saved(
        candidates.groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .join(candidates, [*key, "doc_id"]).dropDuplicates([*key, "doc_id"])
        .withColumn("shared", elsewhere).where(100 * F.col("shared") >= PERCENT * F.col("n"))
        .select(F.col("doc_id").alias("id"), "n", tail("tokens"), tail("counts")), "distinct-sets")
    labels = _links(sets)
    grouped = units.select("doc_id", *key).join(first, key, "left")
    if labels is not None:
        grouped = grouped.join(labels, "id", "left").withColumn("id", F.coalesce("label", "id"))
    return grouped.select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                          F.coalesce("id", "doc_id").alias("component_id"))
