"""Operational reports over enriched and decoded traces.

Every report is a grouped aggregate (partial aggregation before the shuffle)
or a join of such aggregates. Groups are formed with nulls as values of
their own. Inputs:

* ``current``: the current trace table (``current_traces``).
* ``traces``: decoded traces (``decode_traces``).
* ``matched``: the output of ``match_commits``.
* ``messages``: business messages in the record layout.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_CONFIG, TraceConfig, micros
from tracemill.functions.time import (
    day_of,
    hour_of,
    instant_micros,
    instant_of,
    micros_between_ms,
)
from tracemill.operators.enrich import of_type
from tracemill.operators.keys import null_safe_join
from tracemill.operators.running import OFFSETS_PER_CHUNK_BITS, running_total
from tracemill.sources.messages import MESSAGE_POSITION, distinct_messages, last_header, select_topics

POSITION = ["topic", "partition", "offset"]


def _latency_rows(current: DataFrame, kind: str) -> DataFrame:
    return of_type(current, kind).filter(F.col("durationMs").isNotNull())


def latency_by_topic_group(current: DataFrame) -> DataFrame:
    """End-to-end latency summary per topic and consumer group."""
    d = F.col("durationMs")
    return _latency_rows(current, "CONSUME").groupBy("topic", "groupId").agg(
        F.count(F.lit(1)).alias("consumes"),
        F.min(d).alias("min_ms"),
        F.max(d).alias("max_ms"),
        F.avg(d).alias("avg_ms"),
        F.count_if(d < 0).alias("negative"),
    )


def latency_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile end-to-end latency.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy group
    costs no more than a small one; its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("durationMs", [0.5, 0.95, 0.99], accuracy)
    return (
        _latency_rows(current, "CONSUME")
        .groupBy("topic", "groupId")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "topic",
            "groupId",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def ack_latency_by_producer(current: DataFrame) -> DataFrame:
    """Send-to-acknowledge latency summary per topic and producer client."""
    d = F.col("durationMs")
    return _latency_rows(current, "ACK").groupBy("topic", "clientId").agg(
        F.count(F.lit(1)).alias("acks"),
        F.min(d).alias("min_ms"),
        F.max(d).alias("max_ms"),
        F.avg(d).alias("avg_ms"),
    )


def commit_latency_by_group(matched: DataFrame) -> DataFrame:
    """Consume-to-commit latency and commit matching per consumer group."""
    d = F.col("durationMs")
    return (
        matched.groupBy("groupId")
        .agg(F.count(F.lit(1)).alias("commits"), F.count(d).alias("matched"), F.avg(d).alias("avg_ms"), F.max(d).alias("max_ms"))
        .select("groupId", "commits", "matched", (F.col("commits") - F.col("matched")).alias("unmatched"), "avg_ms", "max_ms")
    )


def hourly_latency(current: DataFrame) -> DataFrame:
    """End-to-end latency per topic, group and UTC hour of consumption."""
    d = F.col("durationMs")
    return (
        _latency_rows(current, "CONSUME")
        .withColumn("hour", hour_of(instant_of("date")))
        .groupBy("topic", "groupId", "hour")
        .agg(F.count(F.lit(1)).alias("consumes"), F.avg(d).alias("avg_ms"), F.max(d).alias("max_ms"))
    )


def slowest_deliveries(current: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The k slowest end-to-end deliveries per topic (ties by id).

    Top-k in two rounds: first within (topic, salt), keeping k rows each, then
    within the topic over at most k * salt_buckets survivors, so a topic with
    most of the traffic is ranked by many tasks.
    """
    rows = _latency_rows(current, "CONSUME").withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(salt_buckets)))
    order = [F.col("durationMs").desc(), F.col("id").asc()]
    local = rows.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_salt").orderBy(*order))).filter(
        F.col("_r") <= k
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order))).filter(
        F.col("rank") <= k
    )
    return ranked.select(
        "topic", "rank", "id", "groupId", "clientId", "correlationId", "partition", "offset", "durationMs"
    )


def message_journeys(current: DataFrame) -> DataFrame:
    """One row per located message and consumer group with its figures.

    One pass over the current table: rows are grouped by position and, for
    CONSUMEs and COMMITs, group (conditional aggregates pick each figure);
    the per-position SEND and ACK figures are then spread to the position's
    group rows by a window over that small aggregate.
    """
    kind = F.col("type")
    consumer_row = kind.isin("CONSUME", "COMMIT")
    us = instant_micros("date")
    rows = current.withColumn("_consumer", consumer_row).withColumn("_g", F.when(consumer_row, F.col("groupId")))
    per = rows.groupBy(*POSITION, "_consumer", "_g").agg(
        F.count_if(kind == "SEND").alias("_sends"),
        F.min(F.when(kind == "SEND", F.col("correlationId"))).alias("_cid"),
        F.min(F.when(kind == "SEND", us)).alias("_send_us"),
        F.min(F.when(kind == "ACK", F.col("durationMs"))).alias("_ack_ms"),
        F.count_if(kind == "CONSUME").alias("consumes"),
        F.min_by("durationMs", F.when(kind == "CONSUME", F.struct(us, F.col("id")))).alias("first_consume_ms"),
        F.min_by(
            "durationMs", F.when((kind == "COMMIT") & F.col("durationMs").isNotNull(), F.struct(us, F.col("id")))
        ).alias("commit_ms"),
    )
    at_position = Window.partitionBy(*POSITION)
    spread_out = per.select(
        "*",
        F.sum("_sends").over(at_position).alias("_position_sends"),
        F.min("_cid").over(at_position).alias("correlationId"),
        F.min("_send_us").over(at_position).alias("_first_send_us"),
        F.min("_ack_ms").over(at_position).alias("ack_ms"),
    )
    return spread_out.filter(
        F.col("_consumer") & (F.col("consumes") > 0) & (F.col("_position_sends") > 0)
        & F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    ).select(
        *POSITION,
        F.col("_g").alias("groupId"),
        "correlationId",
        F.timestamp_micros("_first_send_us").alias("send_date"),
        "ack_ms",
        "consumes",
        "first_consume_ms",
        "commit_ms",
    )


def message_positions(messages: DataFrame) -> DataFrame:
    """Distinct positions of business messages, with their broker time."""
    return distinct_messages(messages.select(*MESSAGE_POSITION, "timestamp"))


def consumer_lag(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Last committed offset and remaining lag per group and topic partition."""
    committed = (
        of_type(traces, "COMMIT")
        .filter(F.col("offset") >= 0)
        .groupBy("groupId", "topic", "partition")
        .agg(F.max("offset").alias("committed_offset"))
    )
    # Counting positions from the highest offset down gives, at a committed one, how many lie beyond it.
    positions = message_positions(messages).select("topic", "partition", "offset", F.lit(1).alias("here"))
    marks = committed.select("topic", "partition", F.col("committed_offset").alias("offset"), F.lit(0).alias("here")).distinct()
    down = -F.shiftright("offset", OFFSETS_PER_CHUNK_BITS)
    counted = running_total(positions.unionByName(marks), ["topic", "partition"], down, [F.desc("offset"), "here"], F.col("here"), "lag")
    behind = counted.where("here = 0").select("topic", "partition", F.col("offset").alias("committed_offset"), "lag")
    ends = positions.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))
    out = committed.join(ends, ["topic", "partition"], "left")
    out = null_safe_join(out, behind, ["topic", "partition", "committed_offset"], "left")
    return out.select(
        "groupId", "topic", "partition", "committed_offset", "end_offset", F.coalesce("lag", F.lit(0)).cast("long").alias("lag")
    )


def delivery_completeness(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic and group, how many of the topic's messages the group consumed."""
    positions = message_positions(messages).select(*POSITION)
    per_topic = positions.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    consumed_keys = of_type(traces, "CONSUME").select("topic", "groupId", "partition", "offset").distinct()
    pairs = consumed_keys.select("topic", "groupId").distinct()
    consumed = (
        consumed_keys.join(positions, POSITION, "left_semi").groupBy("topic", "groupId").agg(F.count(F.lit(1)).alias("consumed"))
    )
    out = null_safe_join(pairs, consumed, ["topic", "groupId"], "left").join(per_topic, "topic", "left")
    messages_n = F.coalesce("messages", F.lit(0)).cast("long")
    consumed_n = F.coalesce("consumed", F.lit(0)).cast("long")
    return out.select("topic", "groupId", messages_n.alias("messages"), consumed_n.alias("consumed"), (messages_n - consumed_n).alias("missing"))


def unconsumed_messages(traces: DataFrame, messages: DataFrame, correlations: DataFrame) -> DataFrame:
    """Business messages that no consumer group consumed."""
    positions = message_positions(messages).select(*POSITION, F.col("timestamp").alias("ts"))
    consumed = of_type(traces, "CONSUME").select(*POSITION)
    left = positions.join(consumed, POSITION, "left_anti")
    return left.join(correlations.select(*POSITION, "correlationId"), POSITION, "left").select(*POSITION, "ts", "correlationId")


def throughput_by_topic_hour(messages: DataFrame, config: TraceConfig = DEFAULT_CONFIG) -> DataFrame:
    """Messages, traced messages, tombstones and payload bytes per topic and hour."""
    header = last_header(F.col("headers"), config.header_name)
    listed = F.lit(True)
    if config.topics is not None:
        listed = listed & F.col("topic").isin(list(config.topics))
    if config.topic_pattern is not None:
        listed = listed & F.col("topic").rlike(config.topic_pattern)
    traced = listed & header.isNotNull() & header["value"].isNotNull()
    # Payloads shrink to their length before repeated deliveries are removed.
    rows = messages.select(
        *POSITION,
        hour_of("timestamp").alias("hour"),
        F.coalesce(traced, F.lit(False)).alias("traced"),
        F.col("value").isNull().alias("tombstone"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"),
    )
    return distinct_messages(rows).groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("traced").alias("traced"),
        F.count_if("tombstone").alias("tombstones"),
        F.sum("bytes").alias("payload_bytes"),
    )


def client_topic_map(traces: DataFrame) -> DataFrame:
    """Which clients and groups touch which topics, with counts and activity span."""
    us = instant_micros("date")
    return traces.groupBy("topic", "type", "clientId", "groupId").agg(
        F.count(F.lit(1)).alias("traces"),
        F.timestamp_micros(F.min(us)).alias("first_date"),
        F.timestamp_micros(F.max(us)).alias("last_date"),
    )


def header_quality(messages: DataFrame, config: TraceConfig = DEFAULT_CONFIG) -> DataFrame:
    """How business messages carry the correlation header, per topic."""
    name = config.header_name
    headers = F.col("headers")
    named = F.filter(headers, lambda h: h["key"] == F.lit(name))
    last = F.try_element_at(named, F.lit(-1))
    has = F.coalesce(F.size(named) > 0, F.lit(False))
    other_case = F.exists(headers, lambda h: F.lower(h["key"]) == F.lit(name.lower()))
    rows = select_topics(messages, config.topics, config.topic_pattern).select(
        *POSITION,
        (headers.isNull() | (F.size(headers) == 0)).alias("no_headers"),
        has.alias("with_header"),
        F.coalesce(F.size(named) > 1, F.lit(False)).alias("multiple"),
        (has & last["value"].isNull()).alias("null_last"),
        (has & last["value"].isNotNull() & ~F.is_valid_utf8(last["value"].cast("string"))).alias("invalid_utf8"),
        (~has & F.coalesce(other_case, F.lit(False))).alias("other_case"),
    )
    flags = ["no_headers", "with_header", "multiple", "null_last", "invalid_utf8", "other_case"]
    return distinct_messages(rows).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), *[F.count_if(f).alias(f) for f in flags])


def orphan_sends(traces: DataFrame, located: DataFrame) -> DataFrame:
    """SENDs that could not be tied to any business message."""
    sends = of_type(traces, "SEND")
    tied = located.select("src_partition", "src_offset")
    return sends.join(tied, ["src_partition", "src_offset"], "left_anti").select(
        "id",
        "date",
        "topic",
        "correlationId",
        "clientId",
        "ts",
        "src_partition",
        "src_offset",
        F.when(F.col("correlationId").isNull(), F.lit("no_correlation_id")).otherwise(F.lit("no_message_in_window")).alias("reason"),
    )


def dropped_acks(traces: DataFrame, acked: DataFrame, located: DataFrame) -> DataFrame:
    """ACKs that found no located SEND in the window, and whether one exists at all."""
    acks = of_type(traces, "ACK")
    dropped = acks.join(acked.select("src_partition", "src_offset"), ["src_partition", "src_offset"], "left_anti")
    sent = located.select(*POSITION).distinct().withColumn("has_send", F.lit(True))
    return dropped.join(sent, POSITION, "left").select(
        "id",
        "date",
        "topic",
        "partition",
        "offset",
        "clientId",
        "ts",
        "src_partition",
        "src_offset",
        F.coalesce("has_send", F.lit(False)).alias("has_send"),
    )


def unlinked_consumes(current: DataFrame) -> DataFrame:
    """Consumes without latency per topic and group, split by cause."""
    unlinked = F.col("durationMs").isNull()
    return of_type(current, "CONSUME").groupBy("topic", "groupId").agg(
        F.count(F.lit(1)).alias("consumes"),
        F.count_if(unlinked).alias("unlinked"),
        F.count_if(unlinked & F.col("correlationId").isNull()).alias("untraced"),
        F.count_if(unlinked & F.col("correlationId").isNotNull()).alias("unmatched"),
    )


def negative_latencies(current: DataFrame) -> DataFrame:
    """Clients whose clocks disagree: traces enriched with a negative latency."""
    d = F.col("durationMs")
    return (
        current.filter(d.isNotNull())
        .groupBy("type", "clientId")
        .agg(F.count_if(d < 0).alias("negatives"), F.min(d).alias("min_ms"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("negatives") > 0)
    )


def late_records(traces: DataFrame, threshold: timedelta = timedelta(days=1)) -> DataFrame:
    """Trace records that reached the broker long after their own date."""
    lateness_us = F.unix_micros("ts") - instant_micros("date")
    return (
        traces.withColumn("_late_us", lateness_us)
        .filter(F.col("_late_us") > F.lit(micros(threshold)))
        .select(
            "id",
            "type",
            "date",
            "topic",
            "clientId",
            "groupId",
            "ts",
            "src_partition",
            "src_offset",
            micros_between_ms(F.lit(0), F.col("_late_us")).alias("lateness_ms"),
        )
    )


def duplicate_correlation_ids(correlations: DataFrame) -> DataFrame:
    """Correlation ids carried by more than one message position."""
    return (
        correlations.groupBy("correlationId")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("topic").alias("topics"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("messages") > 1)
    )


def duplicate_trace_ids(traces: DataFrame) -> DataFrame:
    """Trace ids found at more than one position of the trace log."""
    variant = F.struct("type", "date", "topic", "partition", "offset", "correlationId", "clientId", "groupId")
    return (
        traces.groupBy("id")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct(variant).alias("variants"))
        .filter(F.col("records") > 1)
    )


def consumer_rewinds(traces: DataFrame, chunk: timedelta = timedelta(hours=1)) -> DataFrame:
    """Consumes that went back below an offset the group already consumed.

    Per (group, topic, partition), rows are ordered by date, then trace-log
    offset; a rewind is a row whose offset is below the largest offset before
    it. A group's partition holds all its consumes there, so the running
    maximum is computed in chunks of time: within (key, chunk) by a window,
    and across chunks from a per-chunk maximum carried forward.
    """
    key = ["groupId", "topic", "partition"]
    rows = (
        of_type(traces, "CONSUME")
        .filter(F.col("groupId").isNotNull() & F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .withColumn("_us", instant_micros("date"))
        .withColumn("_chunk", F.floor(F.col("_us") / F.lit(micros(chunk))))
    )
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy("_us", "src_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_prior", F.max("offset").over(in_chunk))
    chunk_max = rows.groupBy(*key, "_chunk").agg(F.max("offset").alias("_m"))
    carried = chunk_max.withColumn(
        "_carried", F.max("_m").over(Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select(*key, "_chunk", "_carried")
    flagged = local.join(carried, key + ["_chunk"], "left").withColumn(
        "_rewind", F.col("offset") < F.greatest(F.col("_prior"), F.col("_carried"))
    )
    return (
        flagged.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("consumes"), F.count_if(F.coalesce("_rewind", F.lit(False))).alias("rewinds"))
        .filter(F.col("rewinds") > 0)
    )


def approx_distinct_correlation_ids(correlations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct correlation ids per topic and UTC day (HyperLogLog++)."""
    return correlations.groupBy("topic", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("correlationId", rsd).alias("distinct_ids")
    )


def approx_consumed_messages(traces: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct messages each group consumed per UTC day of the trace date."""
    return (
        of_type(traces, "CONSUME")
        .groupBy("groupId", day_of(instant_of("date")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("consumes"),
            F.approx_count_distinct(F.struct(*POSITION), rsd).alias("distinct_messages"),
        )
    )


def trace_counts_by_hour(classified: DataFrame) -> DataFrame:
    """Raw records per hour of arrival and type, rejected ones as REJECTED."""
    rejected = F.col("reason").isNotNull()
    rows = classified.select(
        hour_of("ts").alias("hour"),
        F.when(rejected, F.lit("REJECTED")).otherwise(F.col("type")).alias("type"),
        F.when(~rejected, F.col("id")).alias("id"),
    )
    counted = rows.groupBy("hour", "type").agg(F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("_ids"))
    return counted.select(
        "hour", "type", "records", F.when(F.col("type") != "REJECTED", F.col("_ids")).alias("distinct_ids")
    )


def consumption_by_group_hour(traces: DataFrame) -> DataFrame:
    """Consumes, distinct consumed messages and commits per group and hour."""
    hour = hour_of(instant_of("date")).alias("hour")
    consumes = of_type(traces, "CONSUME").groupBy("groupId", hour).agg(
        F.count(F.lit(1)).alias("consumes"), F.countDistinct(F.struct(*POSITION)).alias("messages")
    )
    commits = of_type(traces, "COMMIT").groupBy("groupId", hour_of(instant_of("date")).alias("hour")).agg(
        F.count(F.lit(1)).alias("commits")
    )
    out = null_safe_join(consumes, commits, ["groupId", "hour"], "left")
    return out.select("groupId", "hour", "consumes", "messages", F.coalesce("commits", F.lit(0)).cast("long").alias("commits"))


def over_consumption(current: DataFrame) -> DataFrame:
    """Messages one consumer group consumed more than once, with the extra count."""
    key = ["groupId", "topic", "partition", "offset"]
    rows = of_type(current, "CONSUME")
    for c in key:
        rows = rows.filter(F.col(c).isNotNull())
    return (
        rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("consume_count"))
        .filter(F.col("consume_count") > 1)
        .withColumn("extra_count", F.col("consume_count") - 1)
    )



def trace_dashboard(current: DataFrame) -> DataFrame:
    """The trace dashboard's time series: per UTC hour of the trace date, type
    and topic, how many traces the current table holds, how many carry a
    latency, and their mean and largest latency."""
    d = F.col("durationMs")
    return current.groupBy(hour_of(instant_of("date")).alias("hour"), "type", "topic").agg(
        F.count(F.lit(1)).alias("traces"),
        F.count(d).alias("with_latency"),
        F.avg(d).alias("avg_ms"),
        F.max(d).alias("max_ms"),
    )


def missing_acks(traces: DataFrame, located: DataFrame, acked: DataFrame) -> DataFrame:
    """Located SENDs whose message got no enriched ACK.

    One row per located SEND row without an ACK joined at its position.
    ``late_ack`` tells whether an ACK trace for the position exists at all
    (it came outside the window) or none was ever emitted.
    """
    acked_positions = acked.select(*POSITION).distinct()
    any_ack = of_type(traces, "ACK").select(*POSITION).distinct().withColumn("late_ack", F.lit(True))
    return (
        located.join(acked_positions, POSITION, "left_anti")
        .join(any_ack, POSITION, "left")
        .select(
            "id", "date", *POSITION, "correlationId", "clientId", "ts", "src_partition", "src_offset",
            F.coalesce("late_ack", F.lit(False)).alias("late_ack"),
        )
    )
