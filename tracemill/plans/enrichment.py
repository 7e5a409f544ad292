"""One enrichment run over a trace log and the business messages.

``TraceEnrichment`` declares every intermediate result once: classified
records, decoded traces, correlation ids, located SENDs, the enriched ACKs,
CONSUMEs and COMMITs, their union and the current table. Jobs take what they
need and Catalyst prunes the rest.

Two results feed several later steps: the decoded log (every enrichment
reads it) and the located SENDs (three joins read them). Each branch prunes
columns differently, so Spark cannot share their shuffles between branches
and would decode the log once per branch. Given a staging folder, the run
therefore writes these two results once as Parquet, the decoded log
partitioned by trace type so that each branch reads only its own kind, and
reads them back. The written tables also cut the lineage: a lost executor
re-reads them instead of re-decoding the raw log. Without a staging folder
(streaming, or small ad-hoc use) everything stays lazy.

A staged run also looks for repeated deliveries by log position first. There are
few as a rule, and then only these records are shuffled, not the whole raw log.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce
from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_CONFIG, TraceConfig
from tracemill.functions.time import instant_of
from tracemill.operators import commits, current, enrich
from tracemill.schema import ENRICHED_COLUMNS, TRACE_COLUMNS
from tracemill.sources import messages as message_source
from tracemill.sources import traces as trace_source
from tracemill.sources.sinks import COMPRESSION


#: Log positions delivered more than once that each task is given a copy of; with more, the whole log is shuffled.
MOST_REPEATED = 1 << 19


class TraceEnrichment:
    """The enrichment of one trace log against one set of business messages."""

    def __init__(
        self,
        records: DataFrame,
        messages: DataFrame,
        config: TraceConfig = DEFAULT_CONFIG,
        staging: Optional[str] = None,
    ):
        self.records = records
        self.messages = messages
        self.config = config
        self.staging = None if staging is None else f"{staging.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"

    def _stage(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Writes ``df`` once under the run's staging folder and reads it back
        (or returns it unchanged when the run has no staging folder)."""
        if self.staging is None:
            return df
        path = f"{self.staging}/{name}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

    def _classify(self, records: DataFrame, name: str = "repeated") -> DataFrame:
        """Every record of a log once, decoded or with a reject reason."""
        spark = records.sparkSession
        if self.staging is None or records.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
            # A log in few pieces is small, and its shuffle spreads the parsing over all cores.
            return trace_source.classify_records(records)
        repeated = self._stage(trace_source.repeated_positions(records), name)
        if repeated.count() > MOST_REPEATED:
            return trace_source.classify_records(records)
        return trace_source.classify_records(trace_source.without_repeats(records, repeated), dedupe=False)

    @cached_property
    def classified(self) -> DataFrame:
        return self._stage(self._classify(self.records), "classified", ["type"])

    @cached_property
    def traces(self) -> DataFrame:
        return trace_source.accepted(self.classified)

    @cached_property
    def rejected(self) -> DataFrame:
        return trace_source.rejected(self.classified)

    @cached_property
    def correlations(self) -> DataFrame:
        return message_source.extract_correlation(self.messages, self.config)

    @cached_property
    def located(self) -> DataFrame:
        return self._stage(enrich.locate_sends(self.traces, self.correlations, self.config), "located")

    @cached_property
    def acked(self) -> DataFrame:
        return enrich.enrich_ack(self.traces, self.located, self.config)

    @cached_property
    def consumed(self) -> DataFrame:
        return enrich.enrich_consume(self.traces, self.located, self.config)

    @cached_property
    def committed(self) -> DataFrame:
        return commits.match_commits(self.traces, self.config)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.union_enriched(self.located, self.acked, self.consumed, self.committed)

    @cached_property
    def current(self) -> DataFrame:
        return current.current_traces(self.enriched)


class ContinuedEnrichment(TraceEnrichment):
    """The enrichment of new trace logs that continues from a stored trace table.

    The logs are decoded each by itself and count one after the other. Traces of
    earlier runs stand in the stored table only, so its SENDs are located SENDs
    here as well, and its CONSUMEs and COMMITs come first in commit matching.
    Stored rows are partners only: they are not enriched again. A stored row whose
    trace is in the logs too (as after an earlier run over them) is left out, so
    that a repeated run gives the same result.
    """

    def __init__(
        self,
        logs: Sequence[DataFrame],
        messages: DataFrame,
        stored: DataFrame,
        config: TraceConfig = DEFAULT_CONFIG,
        staging: Optional[str] = None,
    ):
        super().__init__(reduce(DataFrame.unionByName, logs), messages, config, staging)
        self.logs = logs
        self.stored = stored

    @cached_property
    def classified(self) -> DataFrame:
        each = [self._classify(log, f"repeated-{k}").withColumn("log", F.lit(k)) for k, log in enumerate(self.logs, 1)]
        return self._stage(reduce(DataFrame.unionByName, each), "classified", ["type"])

    @cached_property
    def partners(self) -> DataFrame:
        """Located SENDs of the logs and of the stored table; a stored one's date is its time."""
        sends = enrich.of_type(self.stored, "SEND").join(self.located.select("id").distinct(), "id", "left_anti")
        sends = sends.withColumns({"ts": instant_of("date"), "src_partition": F.lit(None).cast("int"), "src_offset": F.lit(None).cast("long")})
        return self.located.unionByName(sends.where("ts is not null").select(*ENRICHED_COLUMNS))

    @cached_property
    def acked(self) -> DataFrame:
        return enrich.enrich_ack(self.traces, self.partners, self.config)

    @cached_property
    def consumed(self) -> DataFrame:
        return enrich.enrich_consume(self.traces, self.partners, self.config)

    @cached_property
    def committed(self) -> DataFrame:
        logs = self.classified.where("reason is null").select(*TRACE_COLUMNS, "log")
        return commits.match_commits_after(self.stored, logs, self.config)
