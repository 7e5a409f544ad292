"""The five-step scenario: two traced sends, three untraced messages, one
group reading once and a second group reading twice, committing each pass.
All ids, clients and times are made up for the test."""

from tests.builders import at, correlations_df, trace, traces_df
from tracemill.operators.commits import match_commits
from tracemill.operators.current import current_traces
from tracemill.operators.enrich import enrich_ack, enrich_consume, locate_sends, union_enriched
from tracemill.operators.reports import over_consumption

PRODUCER = "till-3"


def _scenario():
    rows = [
        ("s1", "SEND", 0, dict(topic="orders", correlationId="order-17", clientId=PRODUCER)),
        ("a1", "ACK", 20, dict(topic="orders", partition=0, offset=0, clientId=PRODUCER)),
        ("s2", "SEND", 200, dict(topic="orders", correlationId="order-18", clientId=PRODUCER)),
        ("a2", "ACK", 230, dict(topic="orders", partition=1, offset=3, clientId=PRODUCER)),
    ]
    messages = [(0, 0, "order-17")] + [(1, o, None) for o in range(3)] + [(1, 3, "order-18")]
    for n, (group, consume_at, commit_at) in enumerate([("billing", 1000, 1050), ("stock", 2000, 2060), ("stock", 3000, 3070)]):
        client = f"{group}-reader"
        for p, o, cid in messages:
            rows.append((f"c{n}-{p}-{o}", "CONSUME", consume_at, dict(topic="orders", partition=p, offset=o, correlationId=cid, clientId=client, groupId=group)))
        for p, o in [(0, 0), (1, 3), (2, -1)]:
            rows.append((f"k{n}-{p}-{o}", "COMMIT", commit_at, dict(topic="orders", partition=p, offset=o, clientId=client, groupId=group)))
    data = [trace(i, kind, ms, src_offset=k, **fields) for k, (i, kind, ms, fields) in enumerate(rows)]
    correlations = [("orders", 0, 0, "order-17", at(5)), ("orders", 1, 3, "order-18", at(205))]
    return data, correlations


def test_five_step_scenario(spark):
    data, corr = _scenario()
    traces = traces_df(spark, data)
    located = locate_sends(traces, correlations_df(spark, corr))
    enriched = union_enriched(located, enrich_ack(traces, located), enrich_consume(traces, located), match_commits(traces))
    rows = enriched.collect()
    assert len(rows) == 28
    by_type = {}
    for r in rows:
        by_type.setdefault(r.type, []).append(r)
    assert sorted((r.partition, r.offset) for r in by_type["SEND"]) == [(0, 0), (1, 3)]
    assert sorted(r.durationMs for r in by_type["ACK"]) == [20, 30]
    assert {r.correlationId for r in by_type["ACK"]} == {"order-17", "order-18"}
    consumes = by_type["CONSUME"]
    assert len(consumes) == 15
    assert sorted(r.durationMs for r in consumes if r.durationMs is not None) == [800, 1000, 1800, 2000, 2800, 3000]
    commits = by_type["COMMIT"]
    assert len(commits) == 9
    assert sorted(r.durationMs for r in commits if r.durationMs is not None) == [50, 50, 60, 60, 70, 70]
    assert all(r.durationMs is None for r in commits if r.offset == -1)
    assert {r.correlationId for r in commits if r.offset == 0 and r.durationMs is not None} == {"order-17"}
    over = over_consumption(current_traces(enriched)).collect()
    assert len(over) == 5
    assert {(r.groupId, r.consume_count, r.extra_count) for r in over} == {("stock", 2, 1)}
