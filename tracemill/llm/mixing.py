"""Mixing sources of documents to target weights.

Each source is cut into pseudo-random blocks. A source's target share becomes a
quota of blocks, and a splitting tree deals the quotas out to the output
shards: at each node a multivariate hypergeometric draw decides how many of
each source's blocks go left. A shard then takes the next so many blocks of
each source's permuted order, and its rows are shuffled within the shard. What
the driver holds is one row per source and block, however large the sources.
"""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from tracemill.llm.arrays import blocks, find_words

BLOCKS_PER_SOURCE = 4096
MOST_REPEATS = 3
SHARD_WORDS = 1 << 22
#: The plan (a few dozen bytes a row) is broadcast up to this many rows.
BROADCAST_ROWS = 500_000


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of words (runs of bytes other than space and \\t to \\r) of each text; null has none."""
    counts = [np.bincount(find_words(b).row, minlength=b.last - b.first) for b in blocks(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def share_targets(sizes: Sequence[float], weights: Sequence[float], most_repeats: float = MOST_REPEATS) -> np.ndarray:
    """Targets in proportion to the weights that add up to all sizes.

    No target exceeds most_repeats times its size; what a source can't take is
    shared among the others by weight until none is above.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limit, targets, free = most_repeats * sizes, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        left = sizes.sum() - targets[~free].sum()
        if weights[free].sum() <= 0:
            break
        targets[free] = left * weights[free] / weights[free].sum()
        above = free & (targets > limit)
        if not above.any():
            break
        targets[above] = limit[above]
        free &= ~above
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deals each source's quota of blocks out to shards of near equal block counts."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)

    def split(quota: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            out[first] = quota
            return
        middle = (first + last) // 2
        left = rng.multivariate_hypergeometric(quota, int(quota.sum()) * (middle - first) // (last - first), method="marginals")
        split(left, first, middle)
        split(quota - left, middle, last)

    split(np.asarray(quotas, dtype=np.int64), 0, shards)
    return out


def plan_mix(
    docs: DataFrame, weights: Optional[Mapping[Optional[str], float]] = None, seed: int = 0, most_repeats: int = MOST_REPEATS, shard_words: int = SHARD_WORDS, blocks_per_source: int = BLOCKS_PER_SOURCE
) -> DataFrame:
    """How often, and in which shards, the mix takes each document.

    docs needs doc_id, text and source. weights names every source (None: rows
    without one); by default the sources in code-point order, null last, weigh
    5, 2, 1, repeating. Returns one row per input row: doc (the whole input
    row), size (words), source_size, target (of its source, in words), shards
    (the output shards that take it, once per copy; empty: not taken). Rows
    equal in doc_id and text are taken together. A source misses its target by
    half a block at most, which is one document where blocks hold no more. The
    same input and seed give the same mix.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        count_words(F.col("text")).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(blocks_per_source)).cast("int").alias("block"),
    )
    found = sized.groupBy(F.col("doc.source").alias("source"), "block").agg(F.sum("size").alias("size")).collect()
    names = sorted({r.source for r in found}, key=lambda s: (s is None, s))
    weights = weights if weights is not None else {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    held: dict = {s: [] for s in names}
    for r in sorted(found, key=lambda r: r.block):
        held[r.source].append((r.block, r["size"]))
    sizes = [sum(size for _, size in held[s]) for s in names]
    targets = share_targets(sizes, [weights.get(s, 0) for s in names], most_repeats)

    rng = np.random.default_rng(seed)
    taken = [_take_blocks(held[s], target, rng) for s, target in zip(names, targets)]
    quotas = np.array([len(t) for t in taken], dtype=np.int64)
    shards = int(min(max(1, -(-sum(sizes) // shard_words)), max(1, quotas.sum())))
    dealt = split_quotas(quotas, shards, rng) if len(names) else np.zeros((shards, 0), np.int64)
    rows = []
    for k, s in enumerate(names):
        places: dict[int, list[int]] = {b: [] for b, _ in held[s]}
        for block, shard in zip(taken[k], np.repeat(np.arange(shards), dealt[:, k]).tolist()):
            places[block].append(shard)
        rows += [(s, block, sizes[k], float(targets[k]), where) for block, where in places.items()]
    plan = spark.createDataFrame(rows, "of_source string, of_block int, source_size long, target double, shards array<int>")
    if len(rows) <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    return sized.join(plan, F.col("doc.source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block"))).select("doc", "size", "source_size", "target", "shards")


def _take_blocks(held: list[tuple[int, int]], target: float, rng: np.random.Generator) -> list[int]:
    """Blocks in permuted order, pass after pass, until their words come nearest to the target."""
    total, out = sum(size for _, size in held), []
    passes = int(target // total) if total else 0
    for _ in range(passes):
        out += [held[k][0] for k in rng.permutation(len(held))]
    left = target - passes * total
    for k in rng.permutation(len(held)):
        block, size = held[k]
        if size and size / 2 < left:
            out.append(block)
            left -= size
    return out


def mix_documents(docs: DataFrame, weights: Optional[Mapping[Optional[str], float]] = None, seed: int = 0, **options) -> DataFrame:
    """The mixed documents, with the columns of docs.

    Shard after shard, each in pseudo-random order; a document taken twice
    appears twice. See plan_mix for the parameters.
    """
    taken = plan_mix(docs, weights, seed, **options).select("doc", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), F.col("shard"), F.col("copy"), F.col("doc.doc_id"))
    return taken.repartition("shard").sortWithinPartitions("shard", order).select("doc.*")
