"""Decoding and rejection of raw trace records; all records are made up for the test."""

import json

from tests.builders import at, record, records_df
from tracemill.sources.traces import classify_records, decode_traces, quarantine_traces

GOOD = {"id": "t1", "type": "SEND", "date": "2024-01-01T00:00:00.123456Z", "topic": "orders", "correlationId": "c-1", "clientId": "p"}


def _reasons(spark, values):
    rows = [record(v, i, at(i)) for i, v in enumerate(values)]
    out = quarantine_traces(records_df(spark, rows)).collect()
    return {r.src_offset: r.reason for r in out}


def test_valid_record_is_decoded_with_log_position(spark):
    df = decode_traces(records_df(spark, [record(GOOD, 7, at(5), partition=3)]))
    (row,) = df.collect()
    assert row.id == "t1" and row.type == "SEND" and row.date == GOOD["date"]
    assert row.src_partition == 3 and row.src_offset == 7 and row.ts == at(5).replace(tzinfo=None)
    assert row.partition is None and row.offset is None


def test_reject_reasons_in_order(spark):
    values = [
        None,
        b"",
        b"not json at all",
        b"{",
        b"null",
        b"[1, 2]",
        b'{"type": "SEND"} trailing',
        b"\xff\xfe{}",
        dict(GOOD, type="send"),
        dict(GOOD, type=" ACK"),
        {k: v for k, v in GOOD.items() if k != "type"},
        dict(GOOD, type="HEARTBEAT"),
        dict(GOOD, date="2026-03-04"),
        dict(GOOD, date="2026-03-04 10:11:12"),
        dict(GOOD, date=1772600000000),
        dict(GOOD, date="2026-02-30T10:11:12Z"),
        dict(GOOD, partition="0"),
        dict(GOOD, offset=1.5),
        dict(GOOD, type="bad", partition="0"),
        GOOD,
    ]
    reasons = _reasons(spark, values)
    expected = ["null_value", "null_value", "not_json", "not_json", "not_json", "not_json", "not_json", "not_json",
                "bad_type", "bad_type", "bad_type", "bad_type", "bad_date", "bad_date", "bad_date", "bad_date",
                "bad_field", "bad_field", "bad_type"]
    assert [reasons.get(i) for i in range(len(expected))] == expected
    assert len(values) - 1 not in reasons


def test_raw_text_keeps_invalid_bytes_replaced(spark):
    rows = [record(b"a\xff{", 0, at(0)), record(None, 1, at(1))]
    out = {r.src_offset: r.raw for r in quarantine_traces(records_df(spark, rows)).collect()}
    assert out == {0: "a�{", 1: None}


def test_duplicate_delivery_counts_once(spark):
    rows = [record(GOOD, 4, at(0)), record(GOOD, 4, at(0)), record(b"{", 5, at(1)), record(b"{", 5, at(1))]
    classified = classify_records(records_df(spark, rows))
    assert classified.count() == 2


def test_missing_fields_taken_from_key_and_default_id(spark):
    value = {"type": "COMMIT", "date": "2024-01-01T00:00:00Z", "clientId": "c"}
    key = {"topic": "orders", "partition": 2, "offset": 9, "groupId": "g"}
    (row,) = decode_traces(records_df(spark, [record(value, 11, at(0), partition=4, key=key)])).collect()
    assert (row.topic, row.partition, row.offset, row.groupId) == ("orders", 2, 9, "g")
    assert row.id == "4:11"


def test_value_fields_win_over_key_and_extra_fields_ignored(spark):
    value = dict(GOOD, topic="own", durationMs=5, extra={"a": 1})
    (row,) = decode_traces(records_df(spark, [record(value, 0, at(0), key={"topic": "other"})])).collect()
    assert row.topic == "own"
    assert "durationMs" not in decode_traces(records_df(spark, [record(value, 0, at(0))])).columns


def test_broken_key_is_ignored(spark):
    value = {"type": "ACK", "date": "2024-01-01T00:00:00Z"}
    rows = [record(value, 0, at(0), key=b'{"topic":"t","partition":1,"off')]
    (row,) = decode_traces(records_df(spark, rows)).collect()
    assert row.topic is None and row.partition is None


def test_text_kept_exactly(spark):
    value = dict(GOOD, correlationId=" Größe 1 ", clientId="ÄÖ")
    (row,) = decode_traces(records_df(spark, [record(json.dumps(value, ensure_ascii=False), 0, at(0))])).collect()
    assert row.correlationId == " Größe 1 " and row.clientId == "ÄÖ"
