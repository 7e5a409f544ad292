"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and the folder holding ``trace_records``,
``topic_messages`` and ``trace_documents`` (Parquet, broker record layout for
the two logs) and returns the job's result as a DataFrame. Jobs that write
tables put them under the session's shared work folder
(``spark.checkpoint.dir``), in a subfolder named after the job and its input, so
reruns over the same input find their earlier output and changed input starts
anew. Regular runs over a growing log name their own output folder (``out_dir``)
and continue from what it holds.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, timedelta
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_CONFIG, TraceConfig
from tracemill.operators import commits, consumers, reports, search, services, timelines
from tracemill.plans import batch
from tracemill.plans.enrichment import TraceEnrichment
from tracemill.schema import ENRICHED_SCHEMA
from tracemill.session import work_root
from tracemill.sources import records as record_source
from tracemill.sources import sinks


def enrichment(
    spark: SparkSession, tables_dir: str, config: TraceConfig = DEFAULT_CONFIG, stage: bool = True
) -> TraceEnrichment:
    """The enrichment of the stored trace log against the stored messages.

    With ``stage`` the decoded log and the located SENDs are written once to
    the work folder (see ``TraceEnrichment``); jobs that read the decoded log
    only once leave it off.
    """
    return TraceEnrichment(
        record_source.read_trace_log(spark, tables_dir),
        record_source.read_message_log(spark, tables_dir),
        config,
        staging=f"{work_root(spark)}/staging" if stage else None,
    )


def output_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Work subfolder of a job for the tables that a folder holds now."""
    tables = (record_source.table_path(tables_dir, name) for name in record_source.TABLES)
    state = "\n".join(f"{path} {sinks.path_state(spark, path)}" for path in tables)
    return f"{work_root(spark)}/{job}-{hashlib.sha1(state.encode('utf-8')).hexdigest()[:12]}"


# Decoding and extraction


def decode_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed traces, one per accepted record of the trace log."""
    return enrichment(spark, tables_dir, stage=False).traces


def quarantine_traces(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Rejected trace records, with the reason; written apart from valid ones."""
    run = enrichment(spark, tables_dir, stage=False)
    path = out_dir or output_dir(spark, tables_dir, "quarantine")
    sinks.append_quarantine(run.rejected, path)
    return sinks.read_table(spark, path, run.rejected.withColumn("day", F.lit(None).cast("date")).schema).select(*run.rejected.columns)


def extract_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation id and position of every traced business message."""
    return enrichment(spark, tables_dir, stage=False).correlations


# Enrichment


def locate_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SENDs given the position of their message."""
    return enrichment(spark, tables_dir, stage=False).located


def enrich_ack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACKs given correlation id and send-to-acknowledge latency."""
    return enrichment(spark, tables_dir).acked


def enrich_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CONSUMEs given end-to-end latency; unmatched ones kept."""
    return enrichment(spark, tables_dir).consumed


def match_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COMMITs paired with the pending CONSUME of their position and group."""
    return enrichment(spark, tables_dir).committed


def enrich_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full enriched trace stream."""
    return enrichment(spark, tables_dir).enriched


def current_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per trace id, written as the next version of the searchable trace table."""
    path = sinks.write_version(enrichment(spark, tables_dir).current, output_dir(spark, tables_dir, "current-traces"))
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path)


def _stored_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searchable trace table of this input, written first if there is none yet."""
    path = sinks.latest_version(spark, output_dir(spark, tables_dir, "current-traces"))
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path) if path else current_traces(spark, tables_dir)


def pending_consumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CONSUMEs still waiting for a COMMIT at the end of the log."""
    return commits.pending_consumes(enrichment(spark, tables_dir, stage=False).traces)


def unmatched_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COMMITs that found no pending CONSUME, with the likely reason."""
    return commits.unmatched_commits(enrichment(spark, tables_dir).committed)


# Whole runs and table maintenance


def trace_aggregation_batch(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """The whole batch run; returns the stored current table after it."""
    run = enrichment(spark, tables_dir)
    stored = record_source.read_stored_traces(spark, tables_dir)
    out = out_dir or output_dir(spark, tables_dir, "batch")
    return batch.run_batch(run.records, run.messages, stored, out, run.config)


def trace_aggregation_resume(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """The next scheduled run: the unread rest of the last log and the new log, enriched against the stored current table too.

    Returns the stored table after it.
    """
    logs = [record_source.read_unread_log(spark, tables_dir), record_source.read_trace_log(spark, tables_dir)]
    messages, stored = record_source.read_message_log(spark, tables_dir), record_source.read_stored_traces(spark, tables_dir)
    return batch.resume_batch(logs, messages, stored, out_dir or output_dir(spark, tables_dir, "resume"))


def merge_current_traces(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Upserts this log's current traces into the stored current table, as its next version; returns it."""
    from tracemill.operators.current import merge_current_traces as merge

    run = enrichment(spark, tables_dir)
    path = out_dir or output_dir(spark, tables_dir, "stored-current")
    stored = sinks.read_current_table(spark, path)
    sinks.write_current_table(merge(stored if stored is not None else record_source.read_stored_traces(spark, tables_dir), run.current), path)
    return sinks.read_current_table(spark, path)


def archive_raw_traces(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Appends accepted raw traces to the day-partitioned archive; returns it."""
    run = enrichment(spark, tables_dir)
    path = out_dir or output_dir(spark, tables_dir, "archive")
    sinks.append_archive(run.traces, path)
    return sinks.read_archive(spark, path)


def publish_enriched_traces(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Writes the enriched stream as JSON key/value records; returns them."""
    run = enrichment(spark, tables_dir)
    path = out_dir or output_dir(spark, tables_dir, "enriched")
    sinks.append_enriched_log(run.enriched, path, run.config.output_topic)
    return sinks.read_enriched_log(spark, path)


def reenrich_date_range(
    spark: SparkSession, tables_dir: str, first_day: date = date(2026, 3, 4), last_day: date = date(2026, 3, 5)
) -> DataFrame:
    """Recomputes the enriched traces of a range of UTC days, as a full run gives them, and replaces those days in the enriched log."""
    run = enrichment(spark, tables_dir, stage=False)
    staging = f"{work_root(spark)}/staging"
    rows = batch.reenrich_days(run.records, run.messages, first_day, last_day, run.config, staging)
    path = f"{staging}/reenriched-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    batch.rewrite_days(rows, first_day, last_day, output_dir(spark, tables_dir, "enriched"), run.config)
    return rows


def count_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of archived, rejected, current and stored-table traces.

    The current table holds one row per distinct id of the enriched stream
    and the upserted stored table one per id in either, so both are counted
    from distinct ids without choosing the rows themselves.
    """
    run = enrichment(spark, tables_dir)
    current_ids = run.enriched.select("id").distinct()
    stored_ids = record_source.read_stored_traces(spark, tables_dir).select("id").unionByName(current_ids).distinct()
    return batch.count_tables(run.traces, run.rejected, current_ids, stored_ids)


# Lookups


def _search_source(source: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    if source == "current":
        return _stored_current(spark, tables_dir)
    if source == "raw":
        return enrichment(spark, tables_dir, stage=False).traces
    raise ValueError(f"unknown source {source!r}")


def search_by_field(
    spark: SparkSession, tables_dir: str, source: str = "current", field: str = "correlationId", value: str = "undefined"
) -> DataFrame:
    """Traces whose field equals a value, oldest first."""
    return search.search_by_field(_search_source(source, spark, tables_dir), field, value)


def search_by_fields(
    spark: SparkSession,
    tables_dir: str,
    source: str = "current",
    criteria: tuple = (("type", "COMMIT"), ("groupId", "dwh-loader")),
) -> DataFrame:
    """Traces matching two field values at once, oldest first."""
    return search.search_by_fields(_search_source(source, spark, tables_dir), list(criteria))


# Reports


def over_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.over_consumption(_stored_current(spark, tables_dir))


def latency_by_topic_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_by_topic_group(_stored_current(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_percentiles(_stored_current(spark, tables_dir))


def ack_latency_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ack_latency_by_producer(_stored_current(spark, tables_dir))


def commit_latency_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.commit_latency_by_group(enrichment(spark, tables_dir).committed)


def hourly_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_latency(_stored_current(spark, tables_dir))


def slowest_deliveries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.slowest_deliveries(_stored_current(spark, tables_dir), k)


def message_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.message_journeys(_stored_current(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = enrichment(spark, tables_dir, stage=False)
    return reports.consumer_lag(run.traces, run.messages)


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = enrichment(spark, tables_dir)
    return reports.delivery_completeness(run.traces, run.messages)


def unconsumed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = enrichment(spark, tables_dir, stage=False)
    return reports.unconsumed_messages(run.traces, run.messages, run.correlations)


def throughput_by_topic_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.throughput_by_topic_hour(record_source.read_message_log(spark, tables_dir))


def client_topic_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.client_topic_map(enrichment(spark, tables_dir, stage=False).traces)


def header_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.header_quality(record_source.read_message_log(spark, tables_dir))


def orphan_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = enrichment(spark, tables_dir)
    return reports.orphan_sends(run.traces, run.located)


def dropped_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = enrichment(spark, tables_dir)
    return reports.dropped_acks(run.traces, run.acked, run.located)


def unlinked_consumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unlinked_consumes(_stored_current(spark, tables_dir))


def negative_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_latencies(_stored_current(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str, threshold: timedelta = timedelta(days=1)) -> DataFrame:
    return reports.late_records(enrichment(spark, tables_dir, stage=False).traces, threshold)


def duplicate_correlation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_correlation_ids(enrichment(spark, tables_dir, stage=False).correlations)


def duplicate_trace_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_trace_ids(enrichment(spark, tables_dir, stage=False).traces)


def consumer_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.consumer_rewinds(enrichment(spark, tables_dir).traces)


def approx_distinct_correlation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_correlation_ids(enrichment(spark, tables_dir, stage=False).correlations)


def approx_consumed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_consumed_messages(enrichment(spark, tables_dir, stage=False).traces)


def trace_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trace_counts_by_hour(enrichment(spark, tables_dir, stage=False).classified)


def consumption_by_group_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.consumption_by_group_hour(enrichment(spark, tables_dir).traces)


def trace_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts and latencies per type and topic for the trace dashboard."""
    return reports.trace_dashboard(_stored_current(spark, tables_dir))


def missing_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located SENDs whose message got no enriched ACK."""
    run = enrichment(spark, tables_dir)
    return reports.missing_acks(run.traces, run.located, run.acked)


def commit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CONSUME with the COMMIT that first covered it."""
    return consumers.commit_coverage(enrichment(spark, tables_dir).traces)


def consumer_backlog_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages written, consumed and still waiting, per consumer group, topic and hour."""
    run = enrichment(spark, tables_dir, stage=False)
    return consumers.consumer_backlog_by_hour(run.traces, run.messages)


def message_timelines(spark: SparkSession, tables_dir: str, correlation_ids: Optional[Sequence[str]] = None) -> DataFrame:
    """The stored timelines of messages, of all correlation ids or of those given."""
    return timelines.message_timelines(record_source.read_stored_traces(spark, tables_dir), correlation_ids)


def service_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which producers feed which consumer groups through which topics."""
    return services.service_dependencies(_stored_current(spark, tables_dir))


def latency_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end latency of earlier runs next to that of this log, per topic and group."""
    return services.latency_change(record_source.read_stored_traces(spark, tables_dir), _stored_current(spark, tables_dir))
