"""The whole batch run and its partial re-runs.

``run_batch`` reads the raw trace log and the business messages, sets
malformed records aside, enriches, publishes the enriched stream, archives
accepted records by day and upserts the run's current traces into the stored
current table. Every output is idempotent: a second run over the same input
leaves all of them as they were.

Output folders under ``out_dir``:
``quarantine/`` rejected records by day; ``enriched/`` the published JSON
records by day; ``archive/`` accepted raw traces by day; ``current/`` numbered
versions of the stored current table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_CONFIG, TraceConfig
from tracemill.operators import commits, current, enrich
from tracemill.plans.enrichment import ContinuedEnrichment, TraceEnrichment
from tracemill.schema import DOCUMENT_COLUMNS, ENRICHED_COLUMNS
from tracemill.sources import sinks


@dataclass(frozen=True)
class BatchOutputs:
    root: str

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def current(self) -> str:
        return f"{self.root}/current"


def run_batch(
    records: DataFrame,
    messages: DataFrame,
    stored: Optional[DataFrame],
    out_dir: str,
    config: TraceConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Runs the whole batch job; returns the stored current table after it.

    ``stored`` seeds the current table the first time; once ``out_dir`` holds
    a version, the newest version is the stored table.
    """
    out = BatchOutputs(out_dir.rstrip("/"))
    run = TraceEnrichment(records, messages, config, staging=f"{out.root}/_staging")
    previous = sinks.read_current_table(records.sparkSession, out.current)
    return _write_outputs(run, previous if previous is not None else stored, out)


def resume_batch(
    logs: Sequence[DataFrame],
    messages: DataFrame,
    stored: DataFrame,
    out_dir: str,
    config: TraceConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Runs the batch job over new logs, continuing from the stored current table; returns that table afterwards.

    ``logs`` are the unread rest of an earlier log and the new one, in order. Their
    traces may belong to messages of earlier runs, whose other traces stand only in
    the stored table (see ``ContinuedEnrichment``). ``stored`` is that table the
    first time; afterwards it is the newest version in ``out_dir``.
    """
    out = BatchOutputs(out_dir.rstrip("/"))
    previous = sinks.read_current_table(messages.sparkSession, out.current)
    base = previous if previous is not None else stored
    return _write_outputs(ContinuedEnrichment(logs, messages, base, config, staging=f"{out.root}/_staging"), base, out)


def _write_outputs(run: TraceEnrichment, base: Optional[DataFrame], out: BatchOutputs) -> DataFrame:
    """Writes all outputs of a run; returns the current table, into which its rows are upserted."""
    spark = run.messages.sparkSession
    sinks.append_quarantine(run.rejected, out.quarantine)
    # The enriched rows feed both the published log and the current table.
    enriched = run._stage(run.enriched, "enriched")
    sinks.append_enriched_log(enriched, out.enriched, run.config.output_topic)
    sinks.append_archive(run.traces, out.archive)

    fresh = current.current_traces(enriched)
    merged = fresh.select(*DOCUMENT_COLUMNS)
    if base is not None:
        merged = current.merge_current_traces(base, fresh)
    sinks.write_current_table(merged, out.current)
    if run.staging is not None:
        # Every output is written; the run's own intermediate tables can go.
        sinks.remove_own_folder(spark, run.staging)
    return sinks.read_current_table(spark, out.current)


def _day_start(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def reenrich_days(
    records: DataFrame,
    messages: DataFrame,
    first_day: date,
    last_day: date,
    config: TraceConfig = DEFAULT_CONFIG,
    staging: Optional[str] = None,
) -> DataFrame:
    """The enriched traces whose broker time falls on the given UTC days.

    Equal to the full run's rows for those days. The time-windowed joins only
    need input within the windows around the range, so the logs are read
    with that margin (a filter that reaches the Parquet scan); commit
    matching has no time limit and reads the whole trace history.
    """
    start = _day_start(first_day)
    end = _day_start(last_day) + timedelta(days=1)
    margin = config.send_window + max(config.ack_window, config.consume_window)

    def around(df: DataFrame) -> DataFrame:
        return df.filter((F.col("timestamp") >= F.lit(start - margin)) & (F.col("timestamp") < F.lit(end + margin)))

    nearby = TraceEnrichment(around(records), around(messages), config, staging)
    history = TraceEnrichment(records, messages, config)
    rows = enrich.union_enriched(nearby.located, nearby.acked, nearby.consumed, commits.match_commits(history.traces, config))
    in_range = (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    return rows.filter(in_range).select(*ENRICHED_COLUMNS)


def rewrite_days(rows: DataFrame, first_day: date, last_day: date, enriched_path: str, config: TraceConfig = DEFAULT_CONFIG) -> None:
    """Replaces those days in the enriched trace log with recomputed rows (see reenrich_days)."""
    days = [first_day + timedelta(days=k) for k in range((last_day - first_day).days + 1)]
    sinks.replace_enriched_days(rows, days, enriched_path, config.output_topic)


def count_tables(archive: DataFrame, rejected: DataFrame, current_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Row counts of the raw archive, rejected records, current and stored tables."""
    parts = [("raw", archive), ("rejected", rejected), ("current", current_rows), ("stored", stored)]
    out = None
    for name, df in parts:
        counted = df.agg(F.count(F.lit(1)).alias("trace_count")).select(F.lit(name).alias("table_name"), "trace_count")
        out = counted if out is None else out.unionByName(counted)
    return out
