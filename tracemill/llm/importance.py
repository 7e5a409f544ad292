"""Importance resampling of documents towards a target kind of text.

Two generative models, one of the target texts and one of all texts, give the
probabilities of hashed words and word pairs. The ratio of the two models is a
document's weight, and adding Gumbel noise to its logarithm before taking the
highest k samples documents in proportion to their weights, without repeats.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tracemill.llm.arrays import blocks, find_words, word_hashes, word_runs
from tracemill.llm.workspace import Workspace

FEATURES = 1 << 16
#: Weights are those of a passage of so many features, so that long and short documents compare.
PASSAGE = 64
#: At most about so many target texts are read, picked by the hash of their id.
TARGET_ROWS = 40_000


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Block by block: number of rows, hashed words and word pairs, and their rows."""
    for block in blocks(texts):
        words = find_words(block)
        hashes = word_hashes(block, words)
        pairs, at = word_runs(hashes, words.row, 2)
        values = np.concatenate([hashes, pairs]) >> np.uint64(64 - FEATURES.bit_length() + 1)
        yield block.last - block.first, values.astype(np.int64), np.concatenate([words.row, words.row[at]])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        target, first = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
        for n, values, rows in _features(batch.column(0)):
            own = target[first : first + n][rows]
            counts += [np.bincount(values, minlength=FEATURES), np.bincount(values[own], minlength=FEATURES)]
            first += n
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_pydict({"feature": used, "raw": counts[0][used], "target": counts[1][used]})


def learn_ratio(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """The log ratio of the target's to all documents' probability, for each feature.

    docs needs doc_id and text; target_ids lists the doc_ids of target texts.
    All documents count for the raw model. Without target texts every ratio is 0.
    """
    ids = target_ids.select("doc_id").where("doc_id is not null").distinct()
    share = TARGET_ROWS / max(ids.count(), TARGET_ROWS)
    picked = F.broadcast(ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * share)).withColumn("target", F.lit(True)))
    counted = docs.select("doc_id", "text").join(picked, "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target")).mapInArrow(_count, "feature long, raw long, target long")
    rows = counted.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()  # at most FEATURES rows
    raw, target = np.ones(FEATURES), np.zeros(FEATURES)
    raw[rows["feature"].to_numpy()] += rows["raw"].to_numpy()
    target[rows["feature"].to_numpy()] = rows["target"].to_numpy()
    if not target.any():
        return np.zeros(FEATURES)
    chance = raw / raw.sum()
    # The raw model stands in for what the target sample is too small to show.
    return np.log((target + 0.01 * target.sum() * chance) / (1.01 * target.sum())) - np.log(chance)


def weigh(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """doc_id and log_weight of each document; texts without words weigh log_weight 0."""

    def weights(texts: pa.Array) -> pa.Array:
        out = [np.bincount(rows, weights=ratio[values], minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1) for n, values, rows in _features(texts)]
        return pa.array(PASSAGE * np.concatenate(out) if out else np.zeros(0))

    return docs.select("doc_id", F.arrow_udf(weights, "double")("text").alias("log_weight"))


def resample(docs: DataFrame, target_ids: DataFrame, share: float = 0.5, seed: int = 0) -> DataFrame:
    """doc_id and log_weight of the sampled share of docs.

    The share is exact, rounded down; rows that equal another in doc_id and
    weight get the same noise, and which of them the last places take is
    arbitrary. The same input and seed give the same sample.
    """
    work = Workspace(docs.sparkSession, "importance")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = work.store(weigh(docs, learn_ratio(docs, target_ids)).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "keys")
    total = keyed.count()
    wanted = int(total * share)
    if wanted in (0, total):
        return keyed.select("doc_id", "log_weight").limit(0) if not wanted else keyed.select("doc_id", "log_weight")
    # The limit lies between two quantiles; only the rows between them are ranked.
    low, high = keyed.approxQuantile("key", [max(0.0, 1 - share - 0.005), min(1.0, 1 - share + 0.005)], 0.002)
    above, between = keyed.where(F.col("key") > high), keyed.where(F.col("key").between(low, high))
    rest = between.orderBy(F.desc("key"), "doc_id").limit(wanted - above.count())
    return above.unionAll(rest).select("doc_id", "log_weight")
