"""Pair COMMIT traces with the pending CONSUME of their position and group.

A consumer remembers the latest CONSUME of each (topic, partition, offset,
group); a COMMIT of that key uses it up. Among one key's CONSUMEs and
COMMITs in log order, a COMMIT is therefore matched exactly when the row just
before it is a CONSUME. Log order is the trace-log offset, then the trace id
(then the trace-log partition, to make it total). There is no time limit and
nulls in the key form keys of their own.

The previous row is found with ``lag`` over the key, but a single key may
hold a large share of the log (commits of an empty partition, a consumer
re-reading one position). So the rows of each key are counted first, and for the
few keys with more rows than a chunk has offsets the log is cut into chunks of
trace-log offsets: ``lag`` runs within (key, chunk), and only a row that opens its
chunk looks up the last row of the key's previous chunk, from a per-chunk
aggregate. No task ever holds more than one chunk of one key, and the rows of all
other keys are shuffled once only.

A run that continues from a stored trace table reads several logs one after the
other (``match_commits_after``): the stored CONSUMEs and COMMITs come first, in
order of their dates, then the logs as given.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_CONFIG, TraceConfig
from tracemill.functions.time import instant_micros, latency_ms
from tracemill.schema import ENRICHED_COLUMNS, TRACE_COLUMNS

COMMIT_KEY = ["topic", "partition", "offset", "groupId"]
_CHUNK = "_chunk"
_LOG_ORDER = ["src_offset", "id", "src_partition"]
# Microseconds of stored traces that form one chunk: an hour.
_STORED_CHUNK = 3_600_000_000


def _log_order() -> Column:
    return F.struct(*_LOG_ORDER)


def _log_chunk(config: TraceConfig) -> Column:
    return F.floor(F.col("src_offset") / F.lit(config.commit_chunk_offsets))


def _consumes_and_commits(traces: DataFrame) -> DataFrame:
    return traces.filter(F.col("type").isin("CONSUME", "COMMIT"))


def _key_matches(prefix: str) -> Column:
    cond = F.lit(True)
    for c in COMMIT_KEY:
        cond = cond & F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def previous_rows(rows: DataFrame, order: Sequence[str], chunk: Column, most: int) -> DataFrame:
    """COMMITs with the row just before them in their key's order.

    Adds ``prev``: struct(type, date, correlationId) of that row, or null when
    the COMMIT opens its key's history. Keys with more than ``most`` rows are cut
    into chunks; ``chunk`` must not decrease along ``order``.
    """
    # Keys are counted by their hash: two that share one are at worst both cut.
    key = F.xxhash64(*COMMIT_KEY)
    busy = F.broadcast(rows.groupBy(key.alias("_busy")).count().where(F.col("count") > most).select("_busy"))
    whole = rows.join(busy, key == F.col("_busy"), "left_anti")
    in_key = Window.partitionBy(*COMMIT_KEY).orderBy(*order)
    plain = whole.withColumn("prev", F.lag(_summary()).over(in_key)).filter(F.col("type") == "COMMIT")
    return plain.unionByName(_previous_rows_by_chunk(rows.join(busy, key == F.col("_busy"), "left_semi"), order, chunk))


def _summary() -> Column:
    return F.struct("type", "date", "correlationId")


def _previous_rows_by_chunk(rows: DataFrame, order: Sequence[str], chunk: Column) -> DataFrame:
    """``previous_rows`` for keys of any size."""
    rows = rows.withColumn(_CHUNK, chunk)
    summary = _summary()
    in_chunk = Window.partitionBy(*COMMIT_KEY, _CHUNK).orderBy(*order)
    with_prev = rows.withColumn("prev", F.lag(summary).over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )

    # Last row of every (key, chunk) and, per key, the last row of the chunk before.
    chunk_last = rows.groupBy(*COMMIT_KEY, _CHUNK).agg(F.max_by(summary, F.struct(*order)).alias("last"))
    per_key = Window.partitionBy(*COMMIT_KEY).orderBy(_CHUNK)
    carry = chunk_last.select(
        *[F.col(c).alias("c_" + c) for c in COMMIT_KEY],
        F.col(_CHUNK).alias("c_chunk"),
        F.lag("last").over(per_key).alias("carried"),
    )

    commits = with_prev.filter(F.col("type") == "COMMIT")
    settled = commits.filter(~F.col("_first"))
    openers = (
        commits.filter(F.col("_first"))
        .join(carry, _key_matches("c_") & (F.col(_CHUNK) == F.col("c_chunk")), "left")
        .withColumn("prev", F.col("carried"))
    )
    cols = rows.drop(_CHUNK).columns + ["prev"]
    return settled.select(*cols).unionByName(openers.select(*cols))


def _with_match(rows: DataFrame) -> DataFrame:
    matched = F.coalesce(F.col("prev")["type"] == "CONSUME", F.lit(False))
    return (
        rows.withColumn("correlationId", F.when(matched, F.col("prev")["correlationId"]).otherwise(F.col("correlationId")))
        .withColumn("durationMs", F.when(matched, latency_ms(F.col("prev")["date"], F.col("date"))))
        .select(*ENRICHED_COLUMNS)
    )


def match_commits(traces: DataFrame, config: TraceConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every COMMIT, with the correlation id and latency of the CONSUME it used.

    A matched COMMIT takes the CONSUME's correlation id (even a null one) and
    the latency from the CONSUME's date to its own; an unmatched one is
    returned unchanged with a null latency.
    """
    return _with_match(previous_rows(_consumes_and_commits(traces), _LOG_ORDER, _log_chunk(config), config.commit_chunk_offsets))


def match_commits_after(stored: DataFrame, logs: DataFrame, config: TraceConfig = DEFAULT_CONFIG) -> DataFrame:
    """The COMMITs of several logs, matched also to CONSUMEs of the stored trace table.

    ``logs`` are decoded traces with ``log``, the number of each one's log (from 1).
    Stored CONSUMEs and COMMITs come before them, by date, CONSUMEs first, then
    id; stored rows whose id a log holds, or whose date is no instant, don't count.
    """
    fresh = _consumes_and_commits(logs).select(*TRACE_COLUMNS, "log", F.lit(0).alias("rank"), _log_chunk(config).alias("part"))
    us = instant_micros("date")
    old = (
        _consumes_and_commits(stored)
        .join(logs.select("id").distinct(), "id", "left_anti")
        .withColumn("src_offset", us)
        .where("src_offset is not null")
        .withColumns({
            "ts": F.timestamp_micros("src_offset"), "src_partition": F.lit(0), "log": F.lit(0),
            "rank": (F.col("type") == "COMMIT").cast("int"), "part": F.floor(F.col("src_offset") / F.lit(_STORED_CHUNK)),
        })
    )
    rows = old.select(*fresh.columns).unionByName(fresh)
    order = ["log", "src_offset", "rank", "id", "src_partition"]
    return _with_match(previous_rows(rows, order, F.struct("log", "part"), config.commit_chunk_offsets).where("log > 0"))


def pending_consumes(traces: DataFrame) -> DataFrame:
    """The CONSUMEs still waiting for a COMMIT at the end of the log.

    One per key whose last row in log order is a CONSUME. ``max_by`` is a
    partial aggregate, so a busy key is reduced before the shuffle.
    """
    row = F.struct(*TRACE_COLUMNS)
    last = _consumes_and_commits(traces).groupBy(*COMMIT_KEY).agg(F.max_by(row, _log_order()).alias("r"))
    return last.select("r.*").filter(F.col("type") == "CONSUME").select(*TRACE_COLUMNS)


def unmatched_commits(matched: DataFrame) -> DataFrame:
    """COMMITs that found no pending CONSUME, with the likely reason."""
    return matched.filter(F.col("durationMs").isNull()).select(
        "id",
        "date",
        "topic",
        "partition",
        "offset",
        "clientId",
        "groupId",
        "ts",
        "src_partition",
        "src_offset",
        F.when(F.col("offset") == -1, F.lit("empty_partition")).otherwise(F.lit("no_pending_consume")).alias("reason"),
    )
