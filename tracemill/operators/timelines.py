"""Timelines of messages, looked up in the stored trace table.

A trace belongs to a correlation id that it carries. ACKs and COMMITs are often
stored without one and know only the message's position; they belong to each id
that a SEND at this position carries.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.functions.time import instant_micros, micros_between_ms
from tracemill.operators.running import running_total
from tracemill.schema import POSITION

TIMELINE_COLUMNS = ["correlationId", "seq", "id", "type", "date", *POSITION, "clientId", "groupId", "durationMs", "since_send_ms"]
_MICROS_PER_MINUTE = 60_000_000


def message_timelines(stored: DataFrame, correlation_ids: Optional[Sequence[str]] = None) -> DataFrame:
    """Every trace of each correlation id, numbered by date and id, with the time since its first SEND.

    All ids are looked up unless some are given. Traces whose date is no instant
    come last. A trace without an id can stand in several timelines.
    """
    named = stored.where("correlationId is not null")
    if correlation_ids is not None:
        named = named.where(F.col("correlationId").isin(list(correlation_ids)))
    places = named.where("type = 'SEND'").select("correlationId", *POSITION).distinct()
    unnamed = stored.where("correlationId is null").drop("correlationId").join(places, POSITION)

    rows = named.unionByName(unnamed).withColumn("_us", instant_micros("date"))
    first = rows.where("type = 'SEND'").groupBy("correlationId").agg(F.min("_us").alias("_sent"))
    minute = F.coalesce(F.floor(F.col("_us") / _MICROS_PER_MINUTE), F.lit(2**62))
    numbered = running_total(rows, ["correlationId"], minute, [F.asc_nulls_last("_us"), "id"], F.lit(1), "seq")
    timed = numbered.join(first, "correlationId", "left").withColumn("since_send_ms", micros_between_ms(F.col("_sent"), F.col("_us")))
    return timed.withColumn("seq", F.col("seq").cast("int")).select(*TIMELINE_COLUMNS)
