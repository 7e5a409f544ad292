"""Windows, header name and topic selection are parameters of the run; inputs are made up for the test."""

from datetime import timedelta

from tests.builders import at, correlations_df, message, messages_df, trace, traces_df
from tracemill.config import TraceConfig
from tracemill.operators.enrich import enrich_ack, locate_sends
from tracemill.sources.messages import extract_correlation

MIN = 60_000


def test_send_and_ack_windows_are_parameters(spark):
    traces = traces_df(spark, [
        trace("s", "SEND", 0, topic="t", correlationId="x"),
        trace("a", "ACK", 7 * MIN, topic="t", partition=0, offset=1),
    ])
    corr = correlations_df(spark, [("t", 0, 1, "x", at(6 * MIN))])
    assert locate_sends(traces, corr).count() == 0
    wide = TraceConfig(send_window=timedelta(minutes=6), ack_window=timedelta(minutes=1))
    located = locate_sends(traces, corr, wide)
    assert located.count() == 1
    assert enrich_ack(traces, located, wide).count() == 1
    assert enrich_ack(traces, located, TraceConfig(send_window=timedelta(minutes=6), ack_window=timedelta(seconds=59))).count() == 0


def test_topic_list_and_pattern_select_messages(spark):
    rows = [
        message("orders.created", 0, 0, at(0), [("correlationId", b"a")]),
        message("payments.authorized", 0, 0, at(0), [("correlationId", b"b")]),
        message("audit.access", 0, 0, at(0), [("traceId", b"c")]),
    ]
    df = messages_df(spark, rows)
    assert {r.correlationId for r in extract_correlation(df, TraceConfig(topics=["orders.created"])).collect()} == {"a"}
    assert {r.correlationId for r in extract_correlation(df, TraceConfig(topic_pattern=r"^pay")).collect()} == {"b"}
    assert {r.correlationId for r in extract_correlation(df, TraceConfig(header_name="traceId")).collect()} == {"c"}
