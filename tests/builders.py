"""Small hand-built inputs in the broker record layout.

Every trace, id and message in these helpers is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from tracemill.schema import RECORD_SCHEMA, TRACE_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(ms: float) -> datetime:
    """T0 plus a number of milliseconds."""
    return T0 + timedelta(milliseconds=ms)


def iso(ms: float) -> str:
    """T0 plus ms as an ISO-8601 date with microseconds."""
    return at(ms).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def record(value, offset: int, ts: datetime, partition: int = 0, key=None) -> tuple:
    """One trace-log record; value may be a dict (JSON-encoded), bytes, str or None."""
    if isinstance(value, dict):
        value = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, dict):
        key = json.dumps(key).encode("utf-8")
    return (key, value, "_tracing", partition, offset, ts, [])


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def message(topic: str, partition: int, offset: int, ts: datetime, headers=None) -> tuple:
    """One business message; headers is a list of (name, bytes-or-None)."""
    hs = None if headers is None else [(k, v) for k, v in headers]
    return (None, b"payload", topic, partition, offset, ts, hs)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def trace(id, type, ms, topic=None, partition=None, offset=None, correlationId=None, clientId="c", groupId=None, src_offset=None, ts_ms=None, src_partition=0):
    """One decoded trace; ts is the date truncated to ms unless ts_ms is given."""
    ts = at(int(ms) if ts_ms is None else ts_ms)
    return (
        id, type, iso(ms), topic, partition, offset, correlationId, clientId, groupId,
        ts, src_partition, src_offset if src_offset is not None else int(ms * 1000),
    )


def traces_df(spark, rows):
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def correlations_df(spark, rows):
    """Rows of (topic, partition, offset, correlationId, ts)."""
    return spark.createDataFrame(rows, "topic string, partition int, offset long, correlationId string, ts timestamp")
