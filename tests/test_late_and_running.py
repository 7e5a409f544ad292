"""Strict decoding, late records, empty logs and a job that keeps running; all input is made up."""

import threading
import time

import pytest

from tests.builders import at, iso, message, record, records_df
from tests.test_streaming_edges import _trace
from tracemill.plans import batch
from tracemill.sources import sinks
from tracemill.sources.traces import classify_records

DAY = 86_400_000
GOOD = '{"type":"SEND","date":"2024-01-01T00:00:00Z"}'


@pytest.mark.parametrize("value, reason", [
    (GOOD, None), (GOOD + " \n", None), (GOOD + GOOD, "not_json"), (GOOD + " junk}", "not_json"), (GOOD + "] junk}", "not_json"),
    (GOOD.replace('"', "'"), "not_json"), (GOOD.replace('"SEND"', '"SEND","offset":NaN'), "not_json"), (GOOD.replace('Z"', 'Z\\n"'), "bad_date"),
    (GOOD.replace("}", ',"clientId":"a}b]"}'), None),
])
def test_only_one_whole_object_is_accepted(spark, value, reason):
    assert [r.reason for r in classify_records(records_df(spark, [record(value, 0, at(0))])).collect()] == [reason]


def test_key_fields_count_one_by_one(spark):
    row = classify_records(records_df(spark, [record(GOOD, 0, at(0), key={"topic": "t", "partition": "x", "offset": 7})])).first()
    assert (row.topic, row.partition, row.offset) == ("t", None, 7)


def test_slices_of_one_day_add_up(spark, scratch):
    messages = records_df(spark, [message("t", 0, k, at(0), [("correlationId", f"x{k}".encode())]) for k in range(2)])
    slices = [records_df(spark, [_trace(f"s{k}", "SEND", 1, k, topic="t", correlationId=f"x{k}"), record("junk", 10 + k, at(k))]) for k in range(2)]
    for one in [*slices, *slices]:
        current = batch.run_batch(one, messages, None, scratch)
    out = batch.BatchOutputs(scratch)
    assert sorted(r.id for r in current.collect()) == ["s0", "s1"]
    assert sinks.read_enriched_log(spark, out.enriched).count() == 2
    assert spark.read.parquet(out.quarantine).count() == 2


def test_logs_without_valid_or_without_bad_records(spark, scratch):
    for name, rows in {"none": [], "valid": [_trace("s", "SEND", 1, 0, topic="t", correlationId="x")], "bad": [record("junk", 0, at(0))]}.items():
        for _ in range(2):
            batch.run_batch(records_df(spark, rows), records_df(spark, []), None, f"{scratch}/{name}")
        assert sinks.read_archive(spark, f"{scratch}/{name}/archive").count() == (name == "valid")
