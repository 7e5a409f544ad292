"""Each document together with the text of its neighbour in doc_id order."""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ROWS_PER_RANGE = 5_000
#: Rows whose texts a task holds as Python strings at a time.
ROWS_AT_ONCE = 250


def in_pieces(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def with_following_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and following (the text of the next lower doc_id; after the lowest comes the highest).

    docs needs distinct doc_ids, without nulls; null texts count as empty. Texts
    are shuffled once, to ranges of doc_id; the first document of each range is
    also sent to the range before it.
    """
    ids = docs.select("doc_id")
    ranges = ids.count() // ROWS_PER_RANGE + 1
    limits = np.unique(ids.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges)) if ranges > 1 else np.zeros(0)
    place = F.arrow_udf(lambda x: pa.array(-np.searchsorted(limits, x.to_numpy(zero_copy_only=False)), pa.int64()), "long")
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place("doc_id").alias("range"))
    firsts = sorted(placed.groupBy("range").agg(F.max("doc_id").alias("doc_id")).collect())
    before = docs.sparkSession.createDataFrame([(r.doc_id, firsts[k - 1]["range"]) for k, r in enumerate(firsts)], "first_id long, also long")
    # One row for each range.
    sent = placed.join(F.broadcast(before), F.col("doc_id") == F.col("first_id"), "left").select("doc_id", "text", F.explode(F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("also").alias("range"), F.lit(True).alias("guest")))).alias("to")).where("to.range is not null")
    ordered = sent.select("to.range", "to.guest", "doc_id", "text").repartition(len(firsts) or 1, "range").sortWithinPartitions("range", "guest", F.desc("doc_id"))

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in in_pieces(batches):
            rows, out = batch.to_pylist(), []
            for row in rows:
                if last is not None and not last["guest"]:
                    out.append((last["doc_id"], last["text"], row["text"]))
                last = row
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())], ["doc_id", "text", "following"])

    return ordered.mapInArrow(pair, "doc_id long, text string, following string")
