"""How services depend on one another, and how their latency develops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.time import instant_of
from tracemill.operators.keys import null_safe_join
from tracemill.operators.running import running_total
from tracemill.schema import POSITION


def service_dependencies(current: DataFrame) -> DataFrame:
    """Which producers feed which consumer groups through which topics, from the current trace table.

    A producer feeds a group when a CONSUME of the group and a SEND of the producer
    stand at one position. Each CONSUME counts once for each producer.
    """
    at_position = current.dropna(subset=POSITION)
    sends = at_position.where("type = 'SEND'").select(F.col("clientId").alias("producer"), *POSITION).distinct()
    # Consumes of one message are counted first, so that messages need no distinct count.
    consumes = at_position.where("type = 'CONSUME'").withColumn("at", instant_of("date")).groupBy("groupId", *POSITION).agg(
        F.count("*").alias("consumes"), F.sum("durationMs").alias("total"), F.count("durationMs").alias("timed"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    return consumes.join(sends, POSITION).groupBy("producer", "topic", "groupId").agg(
        F.sum("consumes").alias("consumes"),
        F.count("*").alias("messages"),
        F.try_divide(F.sum("total").cast("double"), F.sum("timed")).alias("avg_ms"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


#: Latencies that differ only in their last 12 bits (4 seconds) form one chunk of a running count.
_CHUNK_BITS = 12


def _percentiles(consumes: DataFrame, side: str) -> DataFrame:
    """Number, median and 95th percentile of latencies per topic and group, exactly, from the counts of each value."""
    keys = ["topic", "groupId"]
    counts = consumes.where("type = 'CONSUME' and durationMs is not null").groupBy(*keys, "durationMs").agg(F.count("*").alias("n"))
    totals = counts.groupBy(*keys).agg(F.sum("n").alias(f"{side}_consumes"))
    upto = running_total(counts, keys, F.shiftright("durationMs", _CHUNK_BITS), ["durationMs"], F.col("n"), "upto")

    def percentile(percent: int) -> Column:
        enough = F.col("upto") * 100 >= F.col(f"{side}_consumes") * percent
        return F.min(F.when(enough, F.col("durationMs"))).alias(f"{side}_p{percent}_ms")

    return null_safe_join(upto, totals, keys).groupBy(*keys, f"{side}_consumes").agg(percentile(50), percentile(95))


def latency_change(stored: DataFrame, current: DataFrame) -> DataFrame:
    """End-to-end latency of earlier runs, as stored, next to that of this run, per topic and group.

    Stored traces that this run holds too count for this run only.
    """
    earlier = stored.join(current.select("id"), "id", "left_anti")
    both = null_safe_join(_percentiles(earlier, "before"), _percentiles(current, "after"), ["topic", "groupId"], "full_outer")
    count = lambda side: F.coalesce(f"{side}_consumes", F.lit(0)).alias(f"{side}_consumes")
    change = lambda p: (F.col(f"after_{p}_ms") - F.col(f"before_{p}_ms")).alias(f"{p}_change_ms")
    latencies = [f"{side}_{p}_ms" for p in ("p50", "p95") for side in ("before", "after")]
    return both.select("topic", "groupId", count("before"), count("after"), *latencies, change("p50"), change("p95"))
