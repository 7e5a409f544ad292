"""Every job with reference SQL returns the same rows as DuckDB does."""

import pytest

from tests.compare import diff, duck_rows, duckdb_over, spark_rows
from tracemill.operators import enrich_sql as E
from tracemill.operators import reports_sql as R
from tracemill.plans import jobs
from tracemill.sources import messages_sql as M
from tracemill.sources import traces_sql as T

PAIRS = [
    (jobs.decode_traces, T.DECODED_TRACES_SQL),
    (jobs.quarantine_traces, T.QUARANTINED_RECORDS_SQL),
    (jobs.archive_raw_traces, T.ARCHIVED_TRACES_SQL),
    (jobs.late_records, T.LATE_RECORDS_SQL),
    (jobs.extract_correlation, M.CORRELATION_IDS_SQL),
    (jobs.duplicate_correlation_ids, M.DUPLICATE_CORRELATION_IDS_SQL),
    (jobs.header_quality, M.HEADER_QUALITY_SQL),
    (jobs.throughput_by_topic_hour, M.THROUGHPUT_BY_TOPIC_HOUR_SQL),
    (jobs.locate_sends, E.LOCATED_SENDS_SQL),
    (jobs.enrich_ack, E.ENRICHED_ACKS_SQL),
    (jobs.enrich_consume, E.ENRICHED_CONSUMES_SQL),
    (jobs.match_commits, E.MATCHED_COMMITS_SQL),
    (jobs.enrich_all, E.ENRICHED_TRACES_SQL),
    (jobs.current_traces, E.CURRENT_TRACES_SQL),
    (jobs.merge_current_traces, E.MERGED_CURRENT_TRACES_SQL),
    (jobs.trace_aggregation_batch, E.MERGED_CURRENT_TRACES_SQL),
    (jobs.over_consumption, E.OVER_CONSUMPTION_SQL),
    (jobs.pending_consumes, E.PENDING_CONSUMES_SQL),
    (jobs.unmatched_commits, E.UNMATCHED_COMMITS_SQL),
    (jobs.count_traces, E.COUNTED_TABLES_SQL),
    (jobs.reenrich_date_range, E.REENRICHED_DAYS_SQL),
    (jobs.latency_by_topic_group, R.LATENCY_BY_TOPIC_GROUP_SQL),
    (jobs.ack_latency_by_producer, R.ACK_LATENCY_BY_PRODUCER_SQL),
    (jobs.commit_latency_by_group, R.COMMIT_LATENCY_BY_GROUP_SQL),
    (jobs.hourly_latency, R.HOURLY_LATENCY_SQL),
    (jobs.slowest_deliveries, R.SLOWEST_DELIVERIES_SQL),
    (jobs.message_journeys, R.MESSAGE_JOURNEYS_SQL),
    (jobs.consumer_lag, R.CONSUMER_LAG_SQL),
    (jobs.delivery_completeness, R.DELIVERY_COMPLETENESS_SQL),
    (jobs.unconsumed_messages, R.UNCONSUMED_MESSAGES_SQL),
    (jobs.client_topic_map, R.CLIENT_TOPIC_MAP_SQL),
    (jobs.orphan_sends, R.ORPHAN_SENDS_SQL),
    (jobs.dropped_acks, R.DROPPED_ACKS_SQL),
    (jobs.unlinked_consumes, R.UNLINKED_CONSUMES_SQL),
    (jobs.negative_latencies, R.NEGATIVE_LATENCIES_SQL),
    (jobs.duplicate_trace_ids, R.DUPLICATE_TRACE_IDS_SQL),
    (jobs.consumer_rewinds, R.CONSUMER_REWINDS_SQL),
    (jobs.trace_counts_by_hour, R.TRACE_COUNTS_BY_HOUR_SQL),
    (jobs.consumption_by_group_hour, R.CONSUMPTION_BY_GROUP_HOUR_SQL),
    (jobs.search_by_field, R.TRACES_OF_UNDEFINED_CORRELATION_SQL),
    (jobs.search_by_fields, R.COMMITS_OF_DWH_LOADER_SQL),
    (jobs.trace_dashboard, R.TRACE_DASHBOARD_SQL),
    (jobs.missing_acks, R.MISSING_ACKS_SQL),
    (jobs.commit_coverage, R.COMMIT_COVERAGE_SQL),
    (jobs.consumer_backlog_by_hour, R.CONSUMER_BACKLOG_BY_HOUR_SQL),
    (jobs.message_timelines, R.MESSAGE_TIMELINES_SQL),
    (jobs.service_dependencies, R.SERVICE_DEPENDENCIES_SQL),
    (jobs.latency_change, R.LATENCY_CHANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    df = job(spark, tables)
    got = spark_rows(df)
    want = duck_rows(duckdb_over(tables), sql, df.columns)
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_counts_within_tolerance(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    con = duckdb_over(tables)
    for job, sql, keys, est in [
        (jobs.approx_distinct_correlation_ids, M.APPROX_DISTINCT_CORRELATION_IDS_SQL, ("topic", "day"), "distinct_ids"),
        (jobs.approx_consumed_messages, R.APPROX_CONSUMED_MESSAGES_SQL, ("groupId", "day"), "distinct_messages"),
    ]:
        df = job(spark, tables)
        exact = {tuple(r[:2]): r for r in duck_rows(con, sql, df.columns)}
        got = {tuple(r[:2]): r for r in spark_rows(df)}
        assert got.keys() == exact.keys()
        for k, row in got.items():
            truth, guess = exact[k][3], row[3]
            assert row[2] == exact[k][2]
            assert abs(guess - truth) <= (1 if truth < 20 else 0.05 * truth)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_percentiles_within_rank_tolerance(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    run = jobs.enrichment(spark, tables)
    rows = [r for r in run.current.collect() if r.type == "CONSUME" and r.durationMs is not None]
    groups = {}
    for r in rows:
        groups.setdefault((r.topic, r.groupId), []).append(r.durationMs)
    out = jobs.latency_percentiles(spark, tables).collect()
    assert {(r.topic, r.groupId) for r in out} == set(groups)
    for r in out:
        values = sorted(groups[(r.topic, r.groupId)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
