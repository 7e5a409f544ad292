"""Tie traces to their message's position and measure latencies.

The four enrichments of the trace stream:

* ``locate_sends``: a SEND carries only the correlation id of its message;
  the message carries the same id in a header. Joined within the send window
  of broker time, the SEND takes the message's topic, partition and offset.
  Every pair in the window gives a row, so a reused id gives several rows.
* ``enrich_ack``: an ACK carries the position; joined to the located SEND of
  that position within the ack window it takes the correlation id and the
  send-to-acknowledge latency. Unmatched ACKs are dropped.
* ``enrich_consume``: a CONSUME joined to the located SEND of its position
  within the consume window takes the end-to-end latency; unmatched consumes
  are kept without one.
* ``match_commits`` (module ``commits``): a COMMIT pairs with the pending
  CONSUME of the same position and group.

A located SEND's broker time is the later of the SEND's and the message's;
the later joins measure their windows from it. Latencies always run from the
traces' own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_CONFIG, TraceConfig, micros
from tracemill.functions.time import latency_ms
from tracemill.operators.window_join import window_join
from tracemill.schema import ENRICHED_COLUMNS, POSITION


def of_type(traces: DataFrame, kind: str) -> DataFrame:
    """The traces of one kind (SEND, ACK, CONSUME or COMMIT)."""
    return traces.filter(F.col("type") == F.lit(kind))


def _with_duration(df: DataFrame, duration=None) -> DataFrame:
    value = F.lit(None).cast("long") if duration is None else duration
    return df.withColumn("durationMs", value).select(*ENRICHED_COLUMNS)


def locate_sends(traces: DataFrame, correlations: DataFrame, config: TraceConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each SEND paired with every message of its correlation id in the send window.

    ``correlations`` is the output of ``extract_correlation``.
    """
    sends = of_type(traces, "SEND").filter(F.col("correlationId").isNotNull())
    messages = correlations.select(
        F.col("topic").alias("m_topic"),
        F.col("partition").alias("m_partition"),
        F.col("offset").alias("m_offset"),
        F.col("correlationId").alias("m_correlationId"),
        F.col("ts").alias("m_ts"),
    )
    joined = window_join(
        sends, messages, [("correlationId", "m_correlationId")], "ts", "m_ts", micros(config.send_window)
    )
    located = joined.select(
        "id",
        "type",
        "date",
        F.col("m_topic").alias("topic"),
        F.col("m_partition").alias("partition"),
        F.col("m_offset").alias("offset"),
        "correlationId",
        "clientId",
        "groupId",
        F.greatest("ts", "m_ts").alias("ts"),
        "src_partition",
        "src_offset",
    )
    return _with_duration(located)


def _located_for_join(located: DataFrame) -> DataFrame:
    return located.select(
        F.col("topic").alias("s_topic"),
        F.col("partition").alias("s_partition"),
        F.col("offset").alias("s_offset"),
        F.col("correlationId").alias("s_correlationId"),
        F.col("date").alias("s_date"),
        F.col("ts").alias("s_ts"),
    )


_POSITION_PAIRS = [(c, "s_" + c) for c in POSITION]


def enrich_ack(traces: DataFrame, located: DataFrame, config: TraceConfig = DEFAULT_CONFIG) -> DataFrame:
    """ACKs joined to located SENDs of the same position in the ack window."""
    acks = of_type(traces, "ACK")
    joined = window_join(
        acks, _located_for_join(located), _POSITION_PAIRS, "ts", "s_ts", micros(config.ack_window)
    )
    joined = joined.withColumn("correlationId", F.col("s_correlationId"))
    return _with_duration(joined, latency_ms("s_date", "date"))


def enrich_consume(traces: DataFrame, located: DataFrame, config: TraceConfig = DEFAULT_CONFIG) -> DataFrame:
    """CONSUMEs with the end-to-end latency from each located SEND in the window.

    A CONSUME without such a SEND is kept once, without latency; a CONSUME
    keeps its own correlation id either way.
    """
    consumes = of_type(traces, "CONSUME")
    joined = window_join(
        consumes,
        _located_for_join(located),
        _POSITION_PAIRS,
        "ts",
        "s_ts",
        micros(config.consume_window),
        how="left",
    )
    return _with_duration(joined, F.when(F.col("s_date").isNotNull(), latency_ms("s_date", "date")))


def union_enriched(*parts: DataFrame) -> DataFrame:
    """All rows of the given enriched streams, repeats kept."""
    out = parts[0].select(*ENRICHED_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*ENRICHED_COLUMNS))
    return out
