"""Continuous jobs: archive, enrichment streams and the current table.

Each ``run_*`` function declares a streaming query over record streams and
runs it with an ``availableNow`` trigger (all input present now, in as many
micro-batches as the source limits allow) or any trigger given. Progress and
operator state live under ``checkpoint``; a restart with the same checkpoint
resumes where the last committed micro-batch ended.

Sinks are idempotent, so a micro-batch replayed after a failure changes
nothing: the archive and quarantine anti-join on the trace-log position, the
enriched log is written by batch number and the current table is merged by id.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tracemill.config import DEFAULT_CONFIG, TraceConfig
from tracemill.operators import current, reports
from tracemill.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from tracemill.sources import sinks
from tracemill.sources.records import read_trace_log
from tracemill.sources.traces import accepted, classify_records, rejected
from tracemill.streaming import commits, joins
from tracemill.streaming.sources import LATENESS, correlation_stream, every_record, every_trace, heartbeat_stream, send_heartbeat, trace_stream, traces_of_type

#: Micro-batches between two compacted versions of the current table.
COMPACT_EVERY = 20
#: Compacted versions that a running job leaves in place, for readers that began before the newest.
KEPT_VERSIONS = 3


_EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _start(writer: DataStreamWriter, trigger: dict, empty_batches: bool) -> StreamingQuery:
    """Starts a query, which keeps the session's settings as they are now."""
    conf = SparkSession.active().conf
    before = conf.get(_EMPTY_BATCHES)
    if not empty_batches:
        conf.set(_EMPTY_BATCHES, "false")
    try:
        return writer.trigger(**trigger).start()
    finally:
        conf.set(_EMPTY_BATCHES, before)


def _run(writers: list, trigger: Optional[dict], empty_batches: bool = False) -> None:
    """Runs queries that read one another's tables, first to last.

    A trigger that ends by itself lets each finish before the next begins. With
    any other all run side by side until one fails or is stopped; then all stop.

    ``empty_batches`` lets a micro-batch without input follow when event time has
    moved on. Only queries that emit rows at that moment need it. For the others it
    would read and write all state once more just to drop old rows, which the next
    micro-batch with input does anyway.
    """
    trigger = trigger or {"availableNow": True}
    if {"availableNow", "once"} & set(trigger):
        for writer in writers:
            _start(writer, trigger, empty_batches).awaitTermination()
        return
    queries = [_start(writer, trigger, empty_batches) for writer in writers]
    try:
        while all(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)
    finally:
        for q in queries:
            q.stop()


def run_archive(records: DataFrame, archive_path: str, quarantine_path: str, checkpoint: str, trigger: Optional[dict] = None) -> None:
    """Archives accepted records by day and quarantines malformed ones."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch)
        sinks.append_archive(accepted(classified), archive_path)
        sinks.append_quarantine(rejected(classified), quarantine_path)

    _run([records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)], trigger)


def _file_writer(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: Optional[dict], empty_batches: bool = False) -> None:
    _run([_file_writer(df, path, checkpoint)], trigger, empty_batches)


def run_send_ack(records: DataFrame, messages: DataFrame, out_path: str, checkpoint: str,
                 config: TraceConfig = DEFAULT_CONFIG, trigger: Optional[dict] = None) -> None:
    """Located SENDs and enriched ACKs, appended to ``out_path``.

    SENDs are located once, into a table beside the progress of the job, which both
    outputs are read from.
    """
    spark, table = records.sparkSession, f"{checkpoint}/located"
    sinks.make_folder(spark, table)
    located = joins.located_stream(traces_of_type(records, "SEND"), correlation_stream(messages, config), config)
    stored = _table_stream(spark, table, located.schema, "m_ts")
    rows = joins.located_rows(stored).unionByName(joins.acked_stream(traces_of_type(records, "ACK"), stored, config))
    _run([_file_writer(located, table, f"{checkpoint}/locate"), _file_writer(rows.select(*ENRICHED_COLUMNS), out_path, f"{checkpoint}/enrich")], trigger)


def run_consume(records: DataFrame, messages: DataFrame, out_path: str, checkpoint: str,
                config: TraceConfig = DEFAULT_CONFIG, trigger: Optional[dict] = None) -> None:
    """CONSUMEs, provisional and enriched, appended to ``out_path``."""
    traces = every_trace(records)
    located = joins.located_stream(traces, correlation_stream(messages, config), config)
    _file_sink(joins.consumed_stream(traces, located, config).select(*ENRICHED_COLUMNS), out_path, checkpoint, trigger)


def run_final_consumes(records: DataFrame, messages: DataFrame, out_path: str, checkpoint: str,
                       config: TraceConfig = DEFAULT_CONFIG, trigger: Optional[dict] = None) -> None:
    """CONSUMEs with their latency, appended to ``out_path`` only once they are final.

    A CONSUME without a SEND is held in the join state until none can come, which
    the event time of both logs decides; see heartbeat_stream() for logs that fall
    silent. Records more than a day behind their log are left out.
    """
    traces = trace_stream(records)
    located = joins.located_stream(traces, correlation_stream(messages, config), config)
    _file_sink(joins.final_consumes(traces, located, config), out_path, checkpoint, trigger, empty_batches=True)


def run_commits(records: DataFrame, out_path: str, checkpoint: str, trigger: Optional[dict] = None) -> None:
    """Matched and unmatched COMMITs, appended to ``out_path``."""
    _file_sink(commits.match_commits_stream(every_trace(records)), out_path, checkpoint, trigger)


def run_expired_consumes(records: DataFrame, out_path: str, checkpoint: str, timeout: timedelta = timedelta(days=1),
                         trigger: Optional[dict] = None, heartbeats: Optional[DataFrame] = None) -> None:
    """CONSUMEs that waited too long for a COMMIT, appended to ``out_path`` as they leave the state."""
    traces = accepted(classify_records(records, dedupe=False))
    if heartbeats is not None:
        traces = traces.unionByName(heartbeats.select(F.col("timestamp").alias("ts")), allowMissingColumns=True)
    _file_sink(commits.expired_consumes(traces, timeout), out_path, checkpoint, trigger, empty_batches=True)


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table of the continuous job: one row per trace id.

    It is the last compacted version and the enriched batches since, merged by
    id. Both are only ever added to, so it can be read while the job runs.
    """
    version = sinks.latest_version(spark, f"{out_dir}/current")
    done = int(version.rsplit("/v", 1)[1]) if version else -1
    schema = StructType([*ENRICHED_SCHEMA.fields, StructField("batch", LongType())])
    rows = sinks.read_table(spark, f"{out_dir}/enriched", schema).filter(F.col("batch") > done).select(*ENRICHED_COLUMNS)
    if version:
        rows = rows.unionByName(spark.read.schema(ENRICHED_SCHEMA).parquet(version))
    return current.current_traces(rows)


def _table_stream(spark: SparkSession, path: str, schema, time_col: str, lateness: str = LATENESS) -> DataFrame:
    """A stream over a table written by an upstream query's file sink."""
    return spark.readStream.schema(schema).parquet(path).withWatermark(time_col, lateness)


def _enrich_in_stages(records: DataFrame, messages: DataFrame, out_dir: str, checkpoint: str, config: TraceConfig) -> tuple[list, DataFrame]:
    """The queries that decode both logs and locate SENDs, each into a table, and the enriched rows as a stream over these.

    So decoding and the send join are done and kept once instead of once per branch.
    """
    spark = records.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("decoded", "correlations", "located")}
    for path in paths.values():
        sinks.make_folder(spark, path)

    def into(df: DataFrame, name: str):
        return df.writeStream.format("parquet").option("path", paths[name]).option("checkpointLocation", f"{checkpoint}/{name}")

    decoded, correlations = every_record(records), correlation_stream(messages, config)
    traces = accepted(_table_stream(spark, paths["decoded"], decoded.schema, "ts"))
    located = joins.located_stream(traces, _table_stream(spark, paths["correlations"], correlations.schema, "ts"), config)
    queries = [into(decoded, "decoded"), into(correlations, "correlations"), into(located, "located")]

    traces = accepted(_table_stream(spark, paths["decoded"], decoded.schema, "ts"))
    located = _table_stream(spark, paths["located"], located.schema, "m_ts")
    rows = (
        joins.located_rows(located)
        .unionByName(joins.acked_stream(traces, located, config))
        .unionByName(joins.consumed_stream(traces, located, config))
        .unionByName(commits.match_commits_stream(traces), allowMissingColumns=True)
    )
    return queries, rows


def run_publish(records: DataFrame, messages: DataFrame, out_dir: str, checkpoint: str,
                config: TraceConfig = DEFAULT_CONFIG, trigger: Optional[dict] = None) -> None:
    """Publishes enriched traces as JSON key and value records while both logs arrive, into ``out_dir``/published.

    Each record is appended exactly once, with the log places of its trace and of
    the SEND that it was joined to. A CONSUME goes out at once, and again when its
    SEND is there; read_published() gives the records that stand.
    """
    queries, rows = _enrich_in_stages(records, messages, out_dir, checkpoint, config)
    published = sinks.encode_enriched(rows, config.output_topic, keep=PUBLISHED_PLACES)
    queries.append(published.writeStream.format("parquet").option("path", f"{out_dir}/published").option("checkpointLocation", f"{checkpoint}/published"))
    _run(queries, trigger)


#: What tells published records with equal text apart.
PUBLISHED_PLACES = ["src_partition", "src_offset", "partner"]


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published records, without early ones that a later one replaced and without those of input delivered twice."""
    schema = StructType.fromDDL("key string, value string, topic string, src_partition int, src_offset long, partner struct<src_partition:int,src_offset:bigint>")
    rows = sinks.read_table(spark, f"{out_dir}/published", schema)
    joined = F.max(F.col("partner").isNotNull()).over(Window.partitionBy("src_partition", "src_offset"))
    standing = rows.withColumn("joined", joined).where("partner is not null or not joined")
    return standing.dropDuplicates([*PUBLISHED_PLACES, "key", "value"]).select("key", "value", "topic")


def run_aggregation(records: DataFrame, messages: DataFrame, out_dir: str, checkpoint: str,
                    config: TraceConfig = DEFAULT_CONFIG, trigger: Optional[dict] = None) -> None:
    """The whole continuous job, as a chain of queries through file tables.

    1. Decode: the trace log, late records included, once into
       ``decoded``; malformed records from there into ``quarantine``; correlation
       ids of the messages into ``correlations``.
    2. Locate: SENDs joined to messages (one copy of that join state) into
       ``located``.
    3. Enrich: located SENDs, ACKs, eager CONSUMEs and matched COMMITs,
       appended to ``enriched``, which now and then is compacted by id into
       the next version of ``current``.

    A micro-batch costs no more than its own rows. ``read_current`` gives the
    current table at any time, and reports on it are as fresh as it is.

    Each stage is exactly-once through its file sink or an idempotent
    foreachBatch. With the default ``availableNow`` trigger the stages run one
    after the other; with a continuous trigger they run side by side.
    """
    queries, rows = _enrich_in_stages(records, messages, out_dir, checkpoint, config)
    malformed = rejected(records.sparkSession.readStream.schema(every_record(records).schema).parquet(f"{out_dir}/decoded"))
    queries.append(
        malformed.writeStream.foreachBatch(
            lambda b, i: sinks.append_quarantine(b.dropDuplicates(["src_partition", "src_offset"]), f"{out_dir}/quarantine")
        ).option("checkpointLocation", f"{checkpoint}/quarantine")
    )

    versions: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out_dir}/enriched/batch={batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            versions.append(f"{out_dir}/current/v{batch_id:08d}")
            read_current(session, out_dir).write.mode("overwrite").parquet(versions[-1])
            if len(versions) > KEPT_VERSIONS:
                sinks.remove_own_folder(session, versions.pop(0))

    rows = rows.select(*ENRICHED_COLUMNS)
    queries.append(rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint}/enriched"))
    _run(queries, trigger)


# Ready-to-run continuous jobs over a folder of stored logs. Each call works
# in a fresh folder under the session's work folder and returns its final
# output once all stored input has been processed.


def _fresh(spark: SparkSession, job: str) -> str:
    from tracemill.session import work_root

    return f"{work_root(spark)}/stream-{job}-{uuid.uuid4().hex[:12]}"


def _logs(spark: SparkSession, tables_dir: str, max_files_per_trigger: Optional[int] = None):
    from tracemill.sources.records import MESSAGE_LOG, TRACE_LOG, table_path
    from tracemill.streaming.sources import read_record_stream

    return (
        read_record_stream(spark, table_path(tables_dir, TRACE_LOG), max_files_per_trigger),
        read_record_stream(spark, table_path(tables_dir, MESSAGE_LOG), max_files_per_trigger),
    )


def stream_archive_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive written by the continuous archiver."""
    out = _fresh(spark, "archive")
    records, _ = _logs(spark, tables_dir)
    run_archive(records, f"{out}/archive", f"{out}/quarantine", f"{out}/_checkpoint")
    return sinks.read_archive(spark, f"{out}/archive")


def stream_send_ack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located SENDs and enriched ACKs emitted by the continuous joins."""
    out = _fresh(spark, "send-ack")
    records, messages = _logs(spark, tables_dir)
    run_send_ack(records, messages, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/rows")


def stream_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per CONSUME id from the eager continuous consume join."""
    out = _fresh(spark, "consume")
    records, messages = _logs(spark, tables_dir)
    run_consume(records, messages, f"{out}/rows", f"{out}/_checkpoint")
    return current.current_traces(spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/rows"))


def stream_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COMMITs emitted by the continuous commit matcher."""
    out = _fresh(spark, "commit")
    records, _ = _logs(spark, tables_dir)
    run_commits(records, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/rows")


def trace_aggregation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table kept by the continuous job."""
    out = _fresh(spark, "aggregation")
    records, messages = _logs(spark, tables_dir)
    run_aggregation(records, messages, out, f"{out}/_checkpoint")
    return read_current(spark, out)


def stream_over_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The over-consumption report on the table that the continuous job keeps."""
    return reports.over_consumption(trace_aggregation_stream(spark, tables_dir))


def stream_latency_by_topic_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly latency report on the table that the continuous job keeps."""
    return reports.hourly_latency(trace_aggregation_stream(spark, tables_dir))


def stream_publish_enriched_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched traces that the continuous job published as JSON records."""
    out = _fresh(spark, "publish")
    records, messages = _logs(spark, tables_dir)
    run_publish(records, messages, out, f"{out}/_checkpoint")
    return read_published(spark, out)


def stream_final_consumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CONSUME with its latency, emitted once and for good; both logs are declared ended after the stored input."""
    out = _fresh(spark, "final-consumes")
    ends = [f"{out}/_trace-heartbeats", f"{out}/_message-heartbeats"]
    for beat in (False, True):
        if beat:
            for path in ends:
                send_heartbeat(spark, path)
        records, messages = (log.unionByName(heartbeat_stream(spark, path)) for log, path in zip(_logs(spark, tables_dir), ends))
        run_final_consumes(records, messages, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/rows")


def _newest_trace_us(log: DataFrame) -> Optional[int]:
    """The largest broker time of a stored log's valid traces, in microseconds.

    Only the last hour of the log is decoded, unless it holds malformed records alone.
    """
    newest = lambda records: accepted(classify_records(records, dedupe=False)).agg(F.max(F.unix_micros("ts"))).first()[0]
    end = log.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if end is None:
        return None
    found = newest(log.where(F.col("timestamp") > F.timestamp_micros(F.lit(end - 3_600_000_000))))
    return newest(log) if found is None else found


def stream_expired_consumes(spark: SparkSession, tables_dir: str, timeout: timedelta = timedelta(days=1)) -> DataFrame:
    """The CONSUMEs that waited longer than the timeout for a COMMIT, as they left the continuous job's state."""
    out = _fresh(spark, "expired-consumes")
    beats, (records, _) = f"{out}/_heartbeats", _logs(spark, tables_dir)
    newest = _newest_trace_us(read_trace_log(spark, tables_dir))
    for beat in (False, True):
        if beat and newest is not None:
            send_heartbeat(spark, beats, datetime.fromtimestamp(newest / 1e6, timezone.utc) + timeout)
        run_expired_consumes(records, f"{out}/rows", f"{out}/_checkpoint", timeout, heartbeats=heartbeat_stream(spark, beats))
    return spark.read.parquet(f"{out}/rows")
