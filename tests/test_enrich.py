"""Enrichment rules on small made-up traces."""

from pyspark.sql import functions as F

from tests.builders import at, correlations_df, iso, trace, traces_df
from tracemill.operators.commits import match_commits
from tracemill.operators.current import current_traces
from tracemill.operators.enrich import enrich_ack, enrich_consume, locate_sends, union_enriched
from tracemill.schema import ENRICHED_SCHEMA

MIN = 60_000
DAY = 86_400_000
CID = "af8074bc-a042-46ef-8064-203fa26cd9b3"


def _run(spark, traces, corr):
    t = traces_df(spark, traces)
    c = correlations_df(spark, corr)
    located = locate_sends(t, c)
    return t, located, enrich_ack(t, located), enrich_consume(t, located), match_commits(t)


def test_documented_latencies(spark):
    dates = ["2020-03-25T15:41:01.365287Z", "2020-03-25T15:41:01.966082Z", "2020-03-25T15:41:37.844039Z", "2020-03-25T15:41:37.851339Z"]
    from datetime import datetime, timezone

    def ts(d):
        return datetime.strptime(d, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc, microsecond=datetime.strptime(d, "%Y-%m-%dT%H:%M:%S.%fZ").microsecond // 1000 * 1000)

    schema_rows = [
        ("s", "SEND", dates[0], "test", None, None, CID, "myProducer", None, ts(dates[0]), 0, 0),
        ("a", "ACK", dates[1], "test", 0, 0, None, "myProducer", None, ts(dates[1]), 0, 1),
        ("c", "CONSUME", dates[2], "test", 0, 0, CID, "myConsumer", "myGroup", ts(dates[2]), 0, 2),
        ("k", "COMMIT", dates[3], "test", 0, 0, None, "myConsumer", "myGroup", ts(dates[3]), 0, 3),
    ]
    t = traces_df(spark, schema_rows)
    c = correlations_df(spark, [("test", 0, 0, CID, ts(dates[0]))])
    located = locate_sends(t, c)
    out = {r.id: (r.durationMs, r.correlationId, r.partition, r.offset) for r in union_enriched(
        located, enrich_ack(t, located), enrich_consume(t, located), match_commits(t)).collect()}
    assert out == {"s": (None, CID, 0, 0), "a": (600, CID, 0, 0), "c": (36478, CID, 0, 0), "k": (7, CID, 0, 0)}


def test_window_edges_inclusive(spark):
    traces = [
        trace("s1", "SEND", 0, topic="t", correlationId="x1"),
        trace("s2", "SEND", 0, topic="t", correlationId="x2"),
        trace("a1", "ACK", 5 * MIN + 2 * MIN, topic="t", partition=0, offset=1),
        trace("a2", "ACK", 5 * MIN + 2 * MIN + 1, topic="t", partition=0, offset=1),
        trace("c1", "CONSUME", 5 * MIN + DAY, topic="t", partition=0, offset=1, groupId="g"),
        trace("c2", "CONSUME", 5 * MIN + DAY + 1, topic="t", partition=0, offset=1, groupId="g"),
    ]
    corr = [("t", 0, 1, "x1", at(5 * MIN)), ("t", 0, 2, "x2", at(5 * MIN + 1))]
    _, located, acked, consumed, _ = _run(spark, traces, corr)
    assert [r.id for r in located.collect()] == ["s1"]
    assert {r.id for r in acked.collect()} == {"a1"}
    lat = {r.id: r.durationMs for r in consumed.collect()}
    assert lat["c1"] == 5 * MIN + DAY and lat["c2"] is None


def test_window_edges_other_side(spark):
    traces = [trace("s1", "SEND", 5 * MIN, topic="t", correlationId="x1")]
    corr = [("t", 0, 1, "x1", at(0)), ("t", 0, 2, "x1", at(-1))]
    _, located, _, _, _ = _run(spark, traces, corr)
    assert [(r.offset) for r in located.collect()] == [1]


def test_located_send_time_is_later_of_the_two(spark):
    traces = [
        trace("s", "SEND", 0, topic="t", correlationId="x"),
        trace("a", "ACK", 5 * MIN, topic="t", partition=0, offset=1),
    ]
    corr = [("t", 0, 1, "x", at(4 * MIN))]
    _, located, acked, _, _ = _run(spark, traces, corr)
    assert located.first().ts.timestamp() == at(4 * MIN).timestamp()
    assert [r.durationMs for r in acked.collect()] == [300000]


def test_window_uses_broker_time_and_latency_uses_date(spark):
    traces = [
        trace("s", "SEND", 0, topic="t", correlationId="x"),
        trace("a", "ACK", 10 * DAY, topic="t", partition=0, offset=1, ts_ms=1000),
    ]
    _, _, acked, _, _ = _run(spark, traces, [("t", 0, 1, "x", at(0))])
    assert [r.durationMs for r in acked.collect()] == [10 * DAY]


def test_reused_id_gives_two_rows_and_one_current(spark):
    traces = [trace("s", "SEND", 0, topic="t", correlationId="x")]
    corr = [("t", 0, 1, "x", at(10)), ("t", 0, 2, "x", at(20))]
    _, located, _, _, _ = _run(spark, traces, corr)
    assert sorted(r.offset for r in located.collect()) == [1, 2]
    (cur,) = current_traces(located).collect()
    assert cur.offset == 2


def test_unlocated_send_drops_send_and_ack_keeps_consume(spark):
    traces = [
        trace("s", "SEND", 0, topic="t", correlationId="x"),
        trace("a", "ACK", 10, topic="t", partition=0, offset=1),
        trace("c", "CONSUME", 100, topic="t", partition=0, offset=1, groupId="g", correlationId="x"),
    ]
    _, located, acked, consumed, _ = _run(spark, traces, [])
    assert located.count() == 0 and acked.count() == 0
    assert [(r.id, r.durationMs, r.correlationId) for r in consumed.collect()] == [("c", None, "x")]


def test_consume_keeps_null_correlation_id(spark):
    traces = [
        trace("s", "SEND", 0, topic="t", correlationId="x"),
        trace("c", "CONSUME", 1.5, topic="t", partition=0, offset=1, groupId="g"),
        trace("d", "CONSUME", -1.5, topic="t", partition=0, offset=1, groupId="h"),
    ]
    _, _, _, consumed, _ = _run(spark, traces, [("t", 0, 1, "x", at(0))])
    out = {r.id: (r.durationMs, r.correlationId) for r in consumed.collect()}
    assert out == {"c": (1, None), "d": (-1, None)}


def test_commit_rules(spark):
    def k(id, kind, off, src, group="g", offset=5, date_ms=None, cid=None):
        return trace(id, kind, date_ms if date_ms is not None else src, topic="t", partition=0, offset=offset,
                     groupId=group, src_offset=src, correlationId=cid)

    traces = [
        k("c1", "CONSUME", 5, 1, cid="first"), k("c2", "CONSUME", 5, 2, cid="second"), k("m1", "COMMIT", 5, 3),
        k("m2", "COMMIT", 5, 4),
        k("m3", "COMMIT", 5, 5, group="other"),
        k("m4", "COMMIT", 5, 6, offset=4),
        k("m5", "COMMIT", 5, 7, offset=6, date_ms=100), k("c5", "CONSUME", 5, 8, offset=6, date_ms=50),
        k("c6", "CONSUME", 5, 9, offset=-1), k("m6", "COMMIT", 5, 10, offset=-1),
    ]
    out = {r.id: (r.durationMs, r.correlationId) for r in match_commits(traces_df(spark, traces)).collect()}
    assert out == {"m1": (1, "second"), "m2": (None, None), "m3": (None, None), "m4": (None, None),
                   "m5": (None, None), "m6": (1, None)}


def test_iso_helper_is_exact():
    assert iso(1.5) == "2024-01-01T00:00:00.001500Z"


def test_current_row_keeps_every_value_and_settles_ties(spark):
    place = dict(type="CONSUME", date=iso(0), topic="Zürich.ZZ", partition=3, offset=-1, correlationId=None, clientId="c", groupId=None, durationMs=7, ts=at(0), src_partition=0)
    rows = [dict(id="a", **place, src_offset=5), dict(id="a", **place, src_offset=3), dict(id="b", **{**place, "topic": None, "offset": None, "durationMs": None}, src_offset=9)]
    got = current_traces(spark.createDataFrame([tuple(r[c] for c in ENRICHED_SCHEMA.fieldNames()) for r in rows], ENRICHED_SCHEMA)).select("*", F.unix_micros("ts").alias("us"))
    want = {r["id"]: r for r in rows[1:]}
    for r in got.collect():
        assert {c: r[c] for c in ENRICHED_SCHEMA.fieldNames() if c != "ts"} == {c: v for c, v in want.pop(r.id).items() if c != "ts"}
        assert r.us == round(at(0).timestamp() * 1_000_000)
    assert not want
