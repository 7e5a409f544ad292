"""Operators against brute-force models on small generated inputs (made up for the test)."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import at, iso, trace, traces_df
from tracemill.config import TraceConfig
from tracemill.operators.commits import match_commits, pending_consumes
from tracemill.operators.current import current_traces
from tracemill.operators.reports import slowest_deliveries
from tracemill.operators.search import search_by_field
from tracemill.operators.window_join import window_join

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sequential_commits(rows):
    """Put/get/delete over a map, in log order: the matching as a consumer does it."""
    pending, out = {}, {}
    for r in sorted(rows, key=lambda r: (r["src_offset"], r["id"])):
        key = (r["offset"], r["groupId"])
        if r["type"] == "CONSUME":
            pending[key] = r
        else:
            p = pending.pop(key, None)
            out[r["id"]] = None if p is None else round((r["ms"] - p["ms"]) * 1000) // 1000
    return out, {k: v["id"] for k, v in pending.items()}


events = st.lists(
    st.tuples(st.sampled_from(["CONSUME", "COMMIT"]), st.integers(0, 2), st.sampled_from(["g", "h", None]), st.integers(0, 40)),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(evts=events, chunk=st.sampled_from([1, 2, 3, 7, 1 << 20]))
def test_commit_matching_equals_sequential_model(spark, evts, chunk):
    rows, data = [], []
    for i, (kind, off, group, ms) in enumerate(evts):
        r = dict(id=f"r{i:03d}", type=kind, offset=off, groupId=group, src_offset=i, ms=ms)
        rows.append(r)
        data.append(trace(r["id"], kind, ms, topic="t", partition=0, offset=off, groupId=group, src_offset=i))
    df = traces_df(spark, data)
    expected, expected_pending = _sequential_commits(rows)
    got = {r.id: r.durationMs for r in match_commits(df, TraceConfig(commit_chunk_offsets=chunk)).collect()}
    assert got == expected
    got_pending = {(r.offset, r.groupId): r.id for r in pending_consumes(df).collect()}
    assert got_pending == expected_pending


@SETTINGS
@given(
    left=st.lists(st.tuples(st.integers(0, 2), st.integers(-20, 20)), max_size=15),
    right=st.lists(st.tuples(st.integers(0, 2), st.integers(-20, 20)), max_size=15),
    w=st.integers(0, 6),
    how=st.sampled_from(["inner", "left"]),
)
def test_window_join_equals_brute_force(spark, left, right, w, how):
    l = spark.createDataFrame([(i, k, at(t)) for i, (k, t) in enumerate(left)], "li int, lk int, lt timestamp")
    r = spark.createDataFrame([(i, k, at(t)) for i, (k, t) in enumerate(right)], "ri int, rk int, rt timestamp")
    got = sorted((x.li, x.ri) for x in window_join(l, r, [("lk", "rk")], "lt", "rt", w * 1000, how).collect())
    want = []
    for i, (k, t) in enumerate(left):
        hits = [j for j, (k2, t2) in enumerate(right) if k2 == k and abs(t - t2) <= w]
        want += [(i, j) for j in hits] or ([(i, None)] if how == "left" else [])
    assert got == sorted(want, key=lambda p: (p[0], -1 if p[1] is None else p[1]))


def _current_order(r):
    def desc_nulls_last(v):
        return (v is None, "" if v is None else v)

    return (
        r[9] is None,
        -r[10].timestamp(),
        r[9] if r[9] is not None else 0,
        r[3] is None,
        tuple(-b for b in r[3].encode()) + (1,) if r[3] is not None else (),
        r[4] is None, -(r[4] or 0),
        r[5] is None, -(r[5] or 0),
        desc_nulls_last(r[6]),
    )


@SETTINGS
@given(rows=st.lists(
    st.tuples(st.sampled_from(["x", "y"]), st.sampled_from([None, 1, 5, -3]), st.integers(0, 3),
              st.sampled_from([None, "a", "ab", "b"]), st.sampled_from([None, 0, 2]), st.sampled_from([None, 1, 7]),
              st.sampled_from([None, "k", "j"])),
    min_size=1, max_size=12))
def test_current_row_choice_equals_sorted_first(spark, rows):
    from tracemill.schema import ENRICHED_SCHEMA

    data = [(id_, "CONSUME", iso(0), topic, part, off, cid, "c", "g", dur, at(ts), 0, i)
            for i, (id_, dur, ts, topic, part, off, cid) in enumerate(rows)]
    got = {r.id: tuple(r) for r in current_traces(spark.createDataFrame(data, ENRICHED_SCHEMA)).collect()}
    for id_ in {d[0] for d in data}:
        mine = sorted((d for d in data if d[0] == id_), key=_current_order)
        best = _current_order(mine[0])
        winners = [tuple(d) for d in mine if _current_order(d) == best]
        assert tuple(got[id_][:-3]) in [w[:-3] for w in winners]


def test_search_numbering_spans_buckets(spark):
    random.seed(3)
    rows = [trace(f"id{i:03d}", "ACK", random.choice([0, 1, 61_000, 3_600_000, 3_600_000]) + i % 3, topic="t", partition=0, offset=i % 4)
            for i in range(60)]
    df = traces_df(spark, rows)
    got = [(r.seq, r.id) for r in search_by_field(df, "partition", "0").orderBy("seq").collect()]
    want = sorted(rows, key=lambda r: (r[2], r[0], r[10], r[11]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_slowest_deliveries_equals_sort(spark):
    from tracemill.schema import ENRICHED_SCHEMA

    random.seed(5)
    data = [(f"c{i:03d}", "CONSUME", iso(0), random.choice(["a", "b", None]), 0, i, None, "cl", "g",
             random.choice([1, 2, 3, 50, 50, 400]), at(0), 0, i) for i in range(200)]
    df = spark.createDataFrame(data, ENRICHED_SCHEMA)
    got = {(r.topic, r.rank): r.id for r in slowest_deliveries(df, k=7, salt_buckets=4).collect()}
    want = {}
    for topic in ["a", "b", None]:
        rows = sorted((d for d in data if d[3] == topic), key=lambda d: (-d[9], d[0]))[:7]
        want.update({(topic, i + 1): d[0] for i, d in enumerate(rows)})
    assert got == want


def test_window_join_rejects_negative_window(spark):
    import pytest

    l = spark.createDataFrame([(1, at(0))], "k int, t timestamp")
    with pytest.raises(ValueError):
        window_join(l, l.selectExpr("k as k2", "t as t2"), [("k", "k2")], "t", "t2", -1)
