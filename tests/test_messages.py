"""Correlation-header extraction; all messages and headers are made up for the test."""

from tests.builders import at, message, messages_df
from tracemill.config import TraceConfig
from tracemill.operators.reports import header_quality
from tracemill.sources.messages import extract_correlation


def _ids(spark, rows, config=TraceConfig()):
    return {r.offset: r.correlationId for r in extract_correlation(messages_df(spark, rows), config).collect()}


def test_last_header_of_exact_name_wins(spark):
    rows = [
        message("t", 0, 0, at(0), [("correlationId", b"old"), ("x", b"y"), ("correlationId", b"new")]),
        message("t", 0, 1, at(0), None),
        message("t", 0, 2, at(0), []),
        message("t", 0, 3, at(0), [("other", b"z")]),
        message("t", 0, 4, at(0), [("CorrelationId", b"case")]),
        message("t", 0, 5, at(0), [("correlationId", b"a"), ("correlationId", None)]),
        message("t", 0, 6, at(0), [("correlationId", b"a\xff")]),
        message("t", 0, 7, at(0), [("correlationId", b"")]),
        message("t", 0, 8, at(0), [("correlationId", b" Inner Space ")]),
    ]
    assert _ids(spark, rows) == {0: "new", 6: "a�", 7: "", 8: " Inner Space "}


def test_repeated_delivery_counts_once_and_topics_filter(spark):
    rows = [
        message("a", 0, 0, at(0), [("correlationId", b"x")]),
        message("a", 0, 0, at(0), [("correlationId", b"x")]),
        message("b", 0, 0, at(0), [("correlationId", b"y")]),
    ]
    assert extract_correlation(messages_df(spark, rows)).count() == 2
    only_a = extract_correlation(messages_df(spark, rows), TraceConfig(topics=["a"])).collect()
    assert [(r.topic, r.correlationId) for r in only_a] == [("a", "x")]


def test_header_name_is_a_parameter(spark):
    rows = [message("t", 0, 0, at(0), [("traceId", b"q")])]
    assert _ids(spark, rows, TraceConfig(header_name="traceId")) == {0: "q"}


def test_header_quality_counts(spark):
    rows = [
        message("t", 0, 0, at(0), None),
        message("t", 0, 1, at(0), []),
        message("t", 0, 2, at(0), [("correlationId", b"a"), ("correlationId", b"b")]),
        message("t", 0, 3, at(0), [("correlationId", None)]),
        message("t", 0, 4, at(0), [("correlationId", b"\xff")]),
        message("t", 0, 5, at(0), [("CorrelationId", b"x")]),
    ]
    (r,) = header_quality(messages_df(spark, rows)).collect()
    assert (r.messages, r.no_headers, r.with_header, r.multiple, r.null_last, r.invalid_utf8, r.other_case) == (6, 2, 3, 1, 1, 1, 1)
