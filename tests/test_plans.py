"""Physical plans of the batch jobs keep the shape they are written for."""

import inspect
from datetime import date

import pytest

from tests.builders import at, iso, record, records_df, trace, traces_df
from tracemill.operators.commits import match_commits
from tracemill.plans import batch, jobs
from tracemill.plans.enrichment import TraceEnrichment
from tracemill.sources.records import read_message_log, read_trace_log

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")

BATCH_JOBS = [
    f
    for name, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__
    and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
    and inspect.signature(f).return_annotation in ("DataFrame", "'DataFrame'")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_no_nested_loop_join_or_python_in_batch_plan(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan]


def test_branches_read_only_their_trace_type(spark, data_dir):
    plan = _plan(jobs.enrich_ack(spark, f"{data_dir}/sf0.001"))
    assert "PartitionFilters: [isnotnull(type" in plan and "= ACK)" in plan


def test_day_range_reaches_the_scan(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    plan = _plan(batch.reenrich_days(read_trace_log(spark, tables), read_message_log(spark, tables), date(2026, 3, 4), date(2026, 3, 5)))
    # The first day less the windows of both joins.
    assert "GreaterThanOrEqual(timestamp,2026-03-02 23:55:00.0), LessThan(timestamp," in plan


def test_raw_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.extract_correlation(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    # key and value lead the record layout; a scan that skips them starts at topic.
    assert scan.split("ReadSchema: ")[1].startswith("struct<topic:string")


def _plan_as_run(df) -> str:
    df.collect()
    return _plan(df).split("Initial Plan")[0]


def test_commit_matching_shuffles_traces_once(spark):
    rows = [trace(f"r{i}", "COMMIT" if i % 2 else "CONSUME", i, "t", 0, i // 2, groupId="g") for i in range(40)]
    plan = _plan_as_run(match_commits(traces_df(spark, rows)))
    # Besides the shuffle of all rows there may be one of keys too large for a task, of which there are none.
    assert plan.count("Exchange hashpartitioning(topic") <= 2


def _send(i: int) -> tuple:
    return record(dict(id=f"s{i}", type="SEND", date=iso(i), correlationId="x"), i, at(i))


def test_raw_log_is_not_shuffled_to_find_repeated_records(spark, scratch, monkeypatch):
    classified = []
    monkeypatch.setattr(TraceEnrichment, "_stage", lambda self, df, name, by=(): classified.append(df) or df)
    assert TraceEnrichment(records_df(spark, [_send(i) for i in range(40)]), None, staging=scratch).classified.count() == 40
    assert "hashpartitioning" not in _plan_as_run(classified[-1].select("id"))


def test_repeated_records_of_a_large_log_count_once(spark, scratch):
    log = records_df(spark, [_send(i) for i in [*range(40), 3, 3, 17]])
    run = TraceEnrichment(log, None, staging=scratch)
    assert sorted(r.src_offset for r in run.traces.collect()) == list(range(40))
