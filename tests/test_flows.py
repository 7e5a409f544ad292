"""Coverage, backlog, timelines, dependencies and latency changes, with expected rows written by hand; all traces are made up."""

import random

from tests.builders import at, iso, message, messages_df, trace, traces_df
from tracemill.operators import consumers, services, timelines
from tracemill.schema import DOCUMENT_SCHEMA, ENRICHED_SCHEMA

HOUR = 3_600_000


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def _on(offset, group="g", **more):
    return dict(topic="t", partition=0, offset=offset, groupId=group, **more)


def test_commit_coverage(spark):
    rows = [
        trace("c1", "CONSUME", 0, **_on(1)),
        trace("c2", "CONSUME", 10, **_on(2)),
        trace("k2", "COMMIT", 20, **_on(2)),  # covers 1 and 2
        trace("c1b", "CONSUME", 30, **_on(1)),  # read again after it
        trace("c3", "CONSUME", 40.5, **_on(3)),
        trace("k1", "COMMIT", 50, **_on(1)),  # covers 1 only
        trace("k3", "COMMIT", 60, **_on(3)),
        # Of two with the same date and offset, the earlier one in the log counts.
        trace("k3b", "COMMIT", 60, **_on(3)),
        trace("c4", "CONSUME", 70, **_on(4)),  # never covered
        trace("c0", "CONSUME", 60, **_on(0)),  # a COMMIT of the same instant covers it
        trace("cx", "CONSUME", 0, **_on(1, "other")),
        trace("cn", "CONSUME", 0, **_on(1, None)),
        trace("kn", "COMMIT", 5, **_on(1, None)),
    ]
    rows = [(*row[:-1], n) for n, row in enumerate(rows)]
    found = consumers.commit_coverage(traces_df(spark, rows))
    assert _rows(found, "id", "commit_id", "commit_offset", "exposed_ms") == [
        ("c0", "k3", 3, 0), ("c1", "k2", 2, 20), ("c1b", "k1", 1, 20), ("c2", "k2", 2, 10), ("c3", "k3", 3, 19), ("c4", None, None, None), ("cn", None, None, None), ("cx", None, None, None),
    ]


def test_commit_coverage_of_a_group_that_jumps_around(spark):
    draw = random.Random(4)
    kinds = [(k, draw.choice(["CONSUME", "COMMIT"]), draw.randrange(0, 40 * HOUR), draw.choice([-1, 0, 5, 1 << 33, *range(60)])) for k in range(900)]
    found = consumers.commit_coverage(traces_df(spark, [trace(str(k), kind, ms, src_offset=k, **_on(offset)) for k, kind, ms, offset in kinds]))
    want = []
    for k, kind, ms, offset in kinds:
        if kind == "CONSUME":
            best = min(((m, o, n) for n, other, m, o in kinds if other == "COMMIT" and m >= ms and o >= offset), default=None)
            want.append((str(k), None, None) if best is None else (str(k), str(best[2]), best[0] - ms))
    assert _rows(found, "id", "commit_id", "exposed_ms") == sorted(want, key=str)


def test_backlog_by_hour(spark):
    messages = [message("t", 0, n, at(ms)) for n, ms in enumerate((0, 10, HOUR, 3 * HOUR))] + [message("t", 0, 0, at(0)), message("quiet", 0, 0, at(0))]
    rows = [
        trace("a", "CONSUME", -5, **_on(0)),  # dated before its message
        trace("b", "CONSUME", 2 * HOUR, **_on(1)),
        trace("b2", "CONSUME", 5 * HOUR, **_on(1)),  # only the first reading counts
        trace("x", "CONSUME", 0, **_on(77)),  # no such message
        trace("late", "CONSUME", HOUR, **_on(2, "h")),
    ]
    found = consumers.consumer_backlog_by_hour(traces_df(spark, rows), messages_df(spark, messages))
    hours = {at(k * HOUR).replace(tzinfo=None): k for k in range(9)}
    assert [(g, hours[h], *rest) for g, h, *rest in _rows(found, "groupId", "hour", "written", "consumed", "backlog")] == [
        ("g", 0, 2, 1, 1), ("g", 1, 1, 0, 2), ("g", 2, 0, 1, 1), ("g", 3, 1, 0, 2),
        ("h", 0, 2, 0, 2), ("h", 1, 1, 1, 2), ("h", 3, 1, 0, 3),
    ]


def test_timelines(spark):
    stored = spark.createDataFrame([
        ("s", "SEND", iso(100), "t", 0, 1, "x", "p", None, None),
        ("a", "ACK", iso(101.9), "t", 0, 1, None, "p", None, 1),
        ("c", "CONSUME", iso(99), "t", 0, 1, "x", "c", "g", -1),
        ("k", "COMMIT", "soon", "t", 0, 1, None, "c", "g", None),
        ("s2", "SEND", iso(100), "t", 0, 1, "y", "p", None, None),
        ("far", "ACK", iso(0), "t", 0, 2, None, "p", None, None),
        ("lone", "CONSUME", iso(0), "t", None, 1, "X", "c", "g", None),
    ], DOCUMENT_SCHEMA)
    want = [
        ("X", 1, "lone", None), ("x", 1, "c", -1), ("x", 2, "s", 0), ("x", 3, "a", 1), ("x", 4, "k", None),
        ("y", 1, "s2", 0), ("y", 2, "a", 1), ("y", 3, "k", None),
    ]
    assert _rows(timelines.message_timelines(stored), "correlationId", "seq", "id", "since_send_ms") == want
    assert _rows(timelines.message_timelines(stored, ["y"]), "correlationId", "seq", "id", "since_send_ms") == want[5:]


def _current(id_, kind, ms, offset, client, group=None, duration=None, topic="t"):
    return (id_, kind, iso(ms), topic, 0, offset, None, client, group, duration, at(ms), 0, 0)


def test_service_dependencies(spark):
    rows = [
        _current("s1", "SEND", 0, 1, "p"), _current("s1b", "SEND", 1, 1, "p"), _current("s1q", "SEND", 1, 1, "q"), _current("s2", "SEND", 0, 2, None),
        _current("c1", "CONSUME", 10, 1, "c", "g", 10), _current("c1b", "CONSUME", 30, 1, "c", "g", 30), _current("c1n", "CONSUME", 5, 1, "c", None),
        _current("c2", "CONSUME", 7, 2, "c", "g"), _current("c3", "CONSUME", 7, 3, "c", "g"),
    ]
    found = services.service_dependencies(spark.createDataFrame(rows, ENRICHED_SCHEMA))
    naive = lambda ms: at(ms).replace(tzinfo=None)
    assert _rows(found, "producer", "groupId", "consumes", "messages", "avg_ms", "first_date", "last_date") == sorted([
        ("p", "g", 2, 1, 20.0, naive(10), naive(30)), ("q", "g", 2, 1, 20.0, naive(10), naive(30)), ("p", None, 1, 1, None, naive(5), naive(5)),
        ("q", None, 1, 1, None, naive(5), naive(5)), (None, "g", 1, 1, None, naive(7), naive(7)),
    ], key=str)


def test_latency_change(spark):
    now = [_current(f"n{k}", "CONSUME", 0, k, "c", "g", k * 10_000) for k in range(1, 21)] + [_current("u", "CONSUME", 0, 1, "c", None, -5), _current("w", "CONSUME", 0, 1, "c", "g")]
    before = [(f"o{k}", "CONSUME", iso(0), "t", 0, k, None, "c", "g", k) for k in (1, 2)] + [("n1", "CONSUME", iso(0), "t", 0, 1, None, "c", "g", 99)]
    found = services.latency_change(spark.createDataFrame(before, DOCUMENT_SCHEMA), spark.createDataFrame(now, ENRICHED_SCHEMA))
    assert sorted((tuple(r) for r in found.collect()), key=str) == [
        ("t", "g", 2, 20, 1, 100_000, 2, 190_000, 99_999, 189_998), ("t", None, 0, 1, None, -5, None, -5, None, None),
    ]


def test_commits_are_searched_by_the_offsets_of_their_own_partition(spark):
    """Offsets far from 0 need no more bits than their partition is long, and the COMMIT's id comes back."""
    schema = (
        "topic string, partition int, groupId string, offset long, src_partition int, src_offset long, us long, is_commit boolean, "
        "commit struct<us:bigint,offset:bigint,src_partition:int,src_offset:bigint,id:string>, lowest long"
    )
    low = 500_000_003
    commit = lambda offset, place, us, id: ("t", 0, "g", offset, 0, place, us, True, (us, offset, 0, place, id), low)
    rows = [("t", 0, "g", low, 0, 1, 10, False, None, low), commit(low + 6, 2, 5, "early"), commit(low + 4, 3, 20, "k"), commit(low + 1, 4, 30, "later")]
    found = consumers._next_commit(spark.createDataFrame(rows, schema), 3).collect()
    assert [(r.src_offset, r.found.id, r.found.offset) for r in found] == [(1, "k", low + 4)]
