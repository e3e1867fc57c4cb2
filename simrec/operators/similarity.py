"""Exact cosine similarity search over stored unit-length TF-IDF vectors.

score(a, b) is the dot product of the two vectors (their cosine), rounded to six decimals.
Results rank by score descending, then id ascending; the seed itself is never a result, and
items sharing no term with the seed still fill a short list with score 0.

Two physical strategies compute the same scores:

* ``scores_for_seed``: a term join against the broadcast vector of one seed (bounded by the
  vocabulary size); cheap when there are few seeds.
* block pairs: vectors are packed by the thousand into arrays, and the packs are dealt into blocks of
  at most ``block_size`` items; every (seed block, item block) pair becomes one ``applyInPandas`` group
  scored pack by pack by ``simrec.operators.blocks``.  The work is quadratic, as exact all-pairs
  search is, but a task holds two blocks of packed vectors and the scores of a tile, hot terms cost
  one matrix product instead of df^2 joined rows, and a task emits only what the caller keeps.
  Large blocks mean few copies of a vector and few candidates per seed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from simrec.operators import blocks
from simrec.operators.blocks import OUTPUT_SCHEMA, PACK_SCHEMA, ROUNDING_MARGIN, pack_pair_scorer, pack_vectors

# The kernel needs only NumPy and pandas, so it travels with each task by value and the
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(blocks)

# Largest block: it is scored in packs, so this bounds replication; its packed vectors take some 40 MB.
DEFAULT_BLOCK_SIZE = 65_536
# Most items of a pack, and most seeds of one when every score leaves the task.
PACK_ITEMS = 8192
SHARED_PACK_SEEDS = 256
# At least this many block pairs per core, so every core gets work.
PAIRS_PER_CORE = 2


def _blocks_for(n: int, block_size: int, cores: int = 1, symmetric: bool = False) -> int:
    """Block count: blocks of at most ``block_size`` items, and enough block pairs to keep
    ``cores`` busy.  Fewer, larger blocks mean fewer copies of every vector entry."""
    nb = max(1, math.ceil(n / block_size))
    while (nb * (nb + 1) // 2 if symmetric else nb) < PAIRS_PER_CORE * cores and nb < n:
        nb += 1
    return nb


def _packs(vectors: DataFrame, n: int, n_blocks: int, pack_items: int = PACK_ITEMS) -> DataFrame:
    """blk, pack and the arrays of each pack's vectors; ``n`` items make ``n_blocks`` blocks."""
    per_block = max(1, math.ceil(n / n_blocks / pack_items))
    pack = F.pmod(F.xxhash64("id"), F.lit(n_blocks * per_block)).cast("int")
    packed = vectors.select(pack.alias("pack"), "id", "term_id", "weight").groupBy("pack").applyInPandas(
        pack_vectors, PACK_SCHEMA)
    return packed.withColumn("blk", F.floor(F.col("pack") / per_block).cast("int"))


def _copies(packs: DataFrame, g1, g2, side) -> DataFrame:
    return packs.select(g1.alias("g1"), g2.alias("g2"), side.alias("side"), "pack", "ids", "sizes", "terms", "weights")


def _every(n_blocks: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _symmetric_groups(packs: DataFrame, n_blocks: int) -> DataFrame:
    """Each pack once per unordered block pair that its block belongs to (n_blocks copies)."""
    first = F.least("blk", "other")
    return _copies(packs.select("*", _every(n_blocks).alias("other")), first, F.greatest("blk", "other"),
                   F.when(F.col("blk") == first, 0).otherwise(1))


def _cross_groups(seed_packs: DataFrame, n_seed_blocks: int, item_packs: DataFrame, n_item_blocks: int) -> DataFrame:
    """Seed packs copied to every item block and item packs to every seed block."""
    return _copies(seed_packs, F.col("blk"), _every(n_item_blocks), F.lit(0)).unionByName(
        _copies(item_packs, _every(n_seed_blocks), F.col("blk"), F.lit(1)))


def block_pair_scores(weights: DataFrame, mode: str, k: int = 10,
                      seeds: DataFrame | None = None, n_items: int | None = None,
                      n_seeds: int | None = None, block_size: int = DEFAULT_BLOCK_SIZE,
                      outside: DataFrame | None = None) -> DataFrame:
    """Unrounded (query_id, id, score) rows from the block-pair kernel.

    ``weights`` holds (id, term_id, weight).  Without ``seeds`` every item is a seed and each
    unordered block pair is scored once; with ``seeds`` (a DataFrame of ``query_id``) only
    their vectors are scored against all items.  ``outside`` holds vectors (id, term_id, weight) that
    are no items; when given, they are the seeds."""
    v = weights.select("id", "term_id", "weight")
    if n_items is None:
        n_items = v.select("id").distinct().count()
    cores = weights.sparkSession.sparkContext.defaultParallelism
    if seeds is None and outside is None:
        nb = _blocks_for(n_items, block_size, cores, symmetric=True)
        groups, pairs = _symmetric_groups(_packs(v, n_items, nb), nb), nb * (nb + 1) // 2
    else:
        seed_v = outside if outside is not None else v.join(
            seeds.select(F.col("query_id").alias("id")).distinct(), "id", "left_semi")
        if n_seeds is None:
            n_seeds = seed_v.select("id").distinct().count()
        n_seed_blocks = _blocks_for(n_seeds, block_size)
        n_item_blocks = _blocks_for(n_items, block_size, math.ceil(cores / n_seed_blocks))
        seed_packs = _packs(seed_v, n_seeds, n_seed_blocks, SHARED_PACK_SEEDS if mode == "shared" else PACK_ITEMS)
        groups = _cross_groups(seed_packs, n_seed_blocks, _packs(v, n_items, n_item_blocks), n_item_blocks)
        pairs = n_seed_blocks * n_item_blocks
    score = pack_pair_scorer(mode, k=k, symmetric=seeds is None and outside is None, seeds_are_items=outside is None)
    # Packed groups are small for their work, so their number decides the number of tasks.
    return groups.repartition(pairs, "g1", "g2").groupBy("g1", "g2").applyInPandas(score, OUTPUT_SCHEMA)


def _smallest_ids(item_ids: DataFrame, n: int) -> list[int]:
    """The n smallest item ids; a bounded list used for the zero-score fill."""
    return [r[0] for r in item_ids.select("id").orderBy("id").limit(n).collect()]


def rank_candidates(candidates: DataFrame, seeds: DataFrame, item_ids: DataFrame, k: int) -> DataFrame:
    """Final top-k per seed from positive candidates plus the zero-score fill.

    Items sharing no term with a seed score 0, and among them the smallest ids win; the k+1
    smallest item ids (minus the seed) at score 0 are therefore enough to fill every list
    exactly, without scoring all pairs.  One shuffle on query_id serves the de-duplication
    and the ranking."""
    fill_ids = _smallest_ids(item_ids, k + 1)
    fill = (
        seeds.select("query_id")
        .select("query_id", F.explode(F.array(*[F.lit(i) for i in fill_ids]).cast("array<long>")).alias("id"))
        .where(F.col("id") != F.col("query_id"))
        .select("query_id", "id", F.lit(0.0).alias("score"))
    ) if fill_ids else None
    scored = candidates.select("query_id", "id", F.round("score", 6).alias("score"))
    if fill is not None:
        scored = scored.unionByName(fill)
    best = (
        scored.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id").asc())
    )
    return (
        best.select("query_id", rank.cast("int").alias("rank"), "id", "score")
        .where(F.col("rank") <= k)
    )


def nearest_neighbours(weights: DataFrame, item_ids: DataFrame, k: int = 10,
                       seeds: DataFrame | None = None,
                       block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """query_id, rank, id, score: the k nearest items of each seed (every item by default).

    ``item_ids`` lists all model items, including those with an empty vector.  When the
    seeds are more than half of the items, scoring each unordered pair once and keeping the
    seeds' rows is cheaper than scoring seeds against all items, so that plan is used."""
    n_items = item_ids.count()
    if seeds is None:
        all_seeds = item_ids.select(F.col("id").alias("query_id"))
        cand = block_pair_scores(weights, "topk", k=k, n_items=n_items, block_size=block_size)
    else:
        all_seeds = seeds.select("query_id").distinct()
        n_seeds = all_seeds.count()
        if 2 * n_seeds > n_items:
            cand = block_pair_scores(weights, "topk", k=k, n_items=n_items, block_size=block_size)
            cand = cand.join(all_seeds, "query_id", "left_semi")
        else:
            cand = block_pair_scores(weights, "topk", k=k, seeds=all_seeds, n_items=n_items,
                                     n_seeds=n_seeds, block_size=block_size)
    return rank_candidates(cand, all_seeds, item_ids, k)


def nearest_to_vectors(vectors: DataFrame, queries: DataFrame, weights: DataFrame, item_ids: DataFrame,
                       k: int = 10) -> DataFrame:
    """query_id, rank, id, score: the k items nearest to vectors from outside the items.

    ``queries`` (query_id) also lists those with an empty vector, which get the smallest ids at
    score 0.  ``vectors`` and ``weights`` hold (id, term_id, weight) over one vocabulary."""
    found = block_pair_scores(weights, "topk", k=k, outside=vectors)
    return rank_candidates(found, queries, item_ids, k)


def scores_for_seed(weights: DataFrame, seed_id) -> DataFrame:
    """query_id, id, score (unrounded) of one seed against every item sharing a term.

    The seed's vector has at most one row per vocabulary term, so it is broadcast and the
    weights table is scanned once without a shuffle."""
    seed = F.broadcast(
        weights.where(F.col("id") == F.lit(seed_id)).select(
            F.col("id").alias("query_id"), "term_id", F.col("weight").alias("qw")
        )
    )
    return (
        weights.join(seed, "term_id")
        .where(F.col("id") != F.col("query_id"))
        .groupBy("query_id", "id")
        .agg(F.sum(F.col("qw") * F.col("weight")).alias("score"))
    )


def top_k_for_seed(weights: DataFrame, item_ids: DataFrame, seed_id, k: int = 10) -> DataFrame:
    """query_id, rank, id, score for a single seed."""
    seeds = item_ids.where(F.col("id") == F.lit(seed_id)).select(F.col("id").alias("query_id"))
    return rank_candidates(scores_for_seed(weights, seed_id), seeds, item_ids, k)


def seed_vectors(weights: DataFrame, seeds: DataFrame) -> DataFrame:
    """query_id, term, weight: the stored vectors of the given seeds."""
    return weights.join(
        seeds.select(F.col("query_id").alias("id")).distinct(), "id", "left_semi"
    ).select(F.col("id").alias("query_id"), "term", "weight")


def shared_term_scores(weights: DataFrame, seeds: DataFrame, n_items: int | None = None,
                       block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """query_id, id, score (rounded) for every seed and other item sharing at least one term."""
    raw = block_pair_scores(weights, "shared", seeds=seeds, n_items=n_items, block_size=block_size)
    return raw.select("query_id", "id", F.round("score", 6).alias("score"))


def pairs_above(weights: DataFrame, threshold: float) -> DataFrame:
    """id_a < id_b, score: every unordered pair whose rounded score is at least ``threshold``.

    Terms are ordered from rare to common.  Each vector indexes its first terms, until the length of
    the rest is below the threshold: two vectors that share only such rests can't reach it.  Items that
    meet at an indexed term are then scored exactly."""
    least = threshold - ROUNDING_MARGIN
    common = weights.groupBy("term_id").agg(F.count("*").alias("df"))
    from_common = Window.partitionBy("id").orderBy(F.desc("df"), "term_id").rowsBetween(Window.unboundedPreceding, 0)
    indexed = (
        weights.join(common, "term_id")
        .withColumn("rest", F.sum(F.col("weight") * F.col("weight")).over(from_common))
        .where(F.col("rest") >= least * least).select("term_id", "id")
    )
    pairs = (
        indexed.withColumnRenamed("id", "id_a").join(indexed.withColumnRenamed("id", "id_b"), "term_id")
        .where("id_a < id_b").select("id_a", "id_b").distinct()
    )
    side = lambda x: weights.select(F.col("id").alias(f"id_{x}"), "term_id", F.col("weight").alias(f"w_{x}"))
    return (
        pairs.join(side("a"), "id_a").join(side("b"), ["id_b", "term_id"])
        .groupBy("id_a", "id_b").agg(F.round(F.sum(F.col("w_a") * F.col("w_b")), 6).alias("score"))
        .where(F.col("score") >= F.lit(threshold))
    )


def equal_vectors(weights: DataFrame) -> DataFrame:
    """id, first_id: the smallest id whose vector equals the item's, for every item with a vector.

    A vector is compared by its number of terms and two 64-bit digests of its (term_id, weight) entries,
    each combined by exclusive or, so thousands of equal items never meet in pairs."""
    entry = lambda *salt: F.bit_xor(F.xxhash64("term_id", "weight", *salt))
    digests = weights.groupBy("id").agg(
        F.count("*").alias("n"), entry().alias("one"), entry(F.lit("other")).alias("other"))
    first = digests.groupBy("n", "one", "other").agg(F.min("id").alias("first_id"))
    return digests.join(first, ["n", "one", "other"]).select("id", "first_id")


def contributions(weights: DataFrame, pairs: DataFrame, top: int = 3) -> DataFrame:
    """query_id, id, term_rank, term, contribution: the ``top`` shared terms of each pair.

    ``pairs`` holds distinct (query_id, id); each pair's shared terms are found by joining both
    vectors on (item, term), so the work is proportional to the seeds' vector sizes."""
    seed_side = weights.select(F.col("id").alias("query_id"), "term", F.col("weight").alias("qw"))
    item_side = weights.select("id", "term", "weight")
    per_term = (
        pairs.join(seed_side, "query_id")
        .join(item_side, ["id", "term"])
        .select("query_id", "id", "term", (F.col("qw") * F.col("weight")).alias("contribution"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "id").orderBy(F.col("contribution").desc(), F.col("term").asc())
    )
    return (
        per_term.select("query_id", "id", rank.cast("int").alias("term_rank"), "term", "contribution")
        .where(F.col("term_rank") <= top)
    )
