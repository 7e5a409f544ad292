"""The current trace table: one row per trace id.

The enriched stream may hold several rows for one id: a SEND located at two
positions, a CONSUME matched to two SENDs, a provisional row written before
its partners arrived. The current table keeps, per id, the first row in this
order: rows with a latency first; then the latest broker time; then the
smallest latency; then the largest topic, partition and offset (nulls last);
then the smallest correlation id (nulls last).

The choice is a ``min`` aggregate over a sort key and the columns that it lacks, so
each id's rows are reduced inside every task before the shuffle, however many rows an
id has, and no column is shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.text import descending_text, text_of_descending
from tracemill.schema import DOCUMENT_COLUMNS, ENRICHED_COLUMNS


def current_order_key() -> Column:
    """Sort key whose smallest value marks an id's current row."""
    return F.struct(
        F.col("durationMs").isNull().alias("no_duration"),
        (-F.unix_micros(F.col("ts"))).alias("newest"),
        "durationMs",
        F.col("topic").isNull().alias("no_topic"),
        descending_text(F.col("topic")).alias("topic"),
        F.col("partition").isNull().alias("no_partition"),
        (-F.col("partition")).alias("partition"),
        F.col("offset").isNull().alias("no_offset"),
        (-F.col("offset")).alias("offset"),
        F.col("correlationId").isNull().alias("no_correlation"),
        "correlationId",
    )


def current_traces(enriched: DataFrame) -> DataFrame:
    """One row per trace id, preferring enriched rows."""
    # The sort key holds these columns already, so the aggregate doesn't carry them twice.
    rest = [c for c in ENRICHED_COLUMNS if c not in ("id", "ts", "durationMs", "topic", "partition", "offset", "correlationId")]
    best = enriched.groupBy("id").agg(F.min(F.struct(current_order_key().alias("key"), *rest)).alias("r"))
    key = F.col("r.key")
    held = {
        "ts": F.timestamp_micros(-key["newest"]),
        "durationMs": key["durationMs"],
        "topic": text_of_descending(key["topic"]),
        "partition": -key["partition"],
        "offset": -key["offset"],
        "correlationId": key["correlationId"],
    }
    return best.select("id", *[c.alias(name) for name, c in held.items()], *[F.col(f"r.{c}") for c in rest]).select(*ENRICHED_COLUMNS)


def merge_current_traces(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Upserts a run's current traces into the stored table by id.

    A new row replaces the stored one, except that a stored row with a
    latency is never replaced by a new row without one.
    """
    new = current.select(*[F.col(c).alias("n_" + c) for c in DOCUMENT_COLUMNS])
    old = stored.select(*[F.col(c).alias("o_" + c) for c in DOCUMENT_COLUMNS])
    joined = old.join(new, F.col("o_id") == F.col("n_id"), "full_outer")
    take_new = F.col("n_id").isNotNull() & (
        F.col("o_id").isNull() | F.col("o_durationMs").isNull() | F.col("n_durationMs").isNotNull()
    )
    return joined.select(
        *[F.when(take_new, F.col("n_" + c)).otherwise(F.col("o_" + c)).alias(c) for c in DOCUMENT_COLUMNS]
    )
