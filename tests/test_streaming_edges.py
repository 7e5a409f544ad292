"""Micro-batch edge cases of the continuous jobs on small made-up logs."""

import glob
import json
import os
import shutil

from tests.builders import at, iso, record
from tracemill.operators.current import current_traces
from tracemill.schema import RECORD_SCHEMA
from tracemill.streaming import jobs as sj


def _release(spark, rows, folder, scratch, n):
    """Writes one micro-batch worth of records as the n-th file of a folder."""
    tmp = f"{scratch}/tmp-{os.path.basename(folder)}-{n}"
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    dst = f"{folder}/part-{n:03d}.parquet"
    shutil.copy(glob.glob(f"{tmp}/part-*.parquet")[0], dst)
    os.utime(dst, (1_700_000_000 + n, 1_700_000_000 + n))


def _trace(id_, kind, ms, log_offset, **fields):
    value = dict(id=id_, type=kind, date=iso(ms), clientId="c", **fields)
    return record(value, log_offset, at(ms))


def test_the_newest_trace_may_stand_long_before_malformed_records(spark):
    # The last record, of an unknown type, is made up for this test.
    rows = [_trace("a", "SEND", 5, 0), _trace("b", "CONSUME", 3, 1), _trace("c", "OTHER", 9 * 3_600_000, 2)]
    newest = lambda rows: sj._newest_trace_us(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert newest(rows) == at(5).timestamp() * 1_000_000
    assert newest(rows[2:]) is None and newest([]) is None
