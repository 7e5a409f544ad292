"""A run that continues from the stored table of earlier runs; all traces are made up."""

from tests.builders import at, iso, message, record, records_df
from tests.compare import diff, duck_rows, duckdb_over, spark_rows
from tracemill.operators.enrich_sql import RESUMED_CURRENT_TRACES_SQL
from tracemill.plans import batch, jobs
from tracemill.schema import DOCUMENT_SCHEMA
from tracemill.sources import sinks

POSITION = dict(topic="t", partition=0)


def _log(spark, partition, *traces):
    """Records of one trace log: (id, type, ms, fields)."""
    rows = [record(dict(id=i, type=kind, date=iso(ms), clientId="c", **fields), n, at(ms), partition) for n, (i, kind, ms, fields) in enumerate(traces)]
    return records_df(spark, [*rows, rows[0], record("junk", 99, at(0), partition)])


def test_new_traces_find_partners_in_the_stored_table(spark, scratch):
    stored = spark.createDataFrame([
        ("s1", "SEND", iso(0), "t", 0, 1, "x1", "p", None, None),
        ("c1", "CONSUME", iso(50), "t", 0, 1, "x1", "c", "g", 50),
        ("c2", "CONSUME", iso(60), "t", 0, 2, "x2", "c", "g", None),
        ("k2", "COMMIT", iso(70), "t", 0, 2, "x2", "c", "g", 10),
        ("c3", "CONSUME", "no date", "t", 0, 3, "x3", "c", "g", None),
        ("s9", "SEND", iso(900), "t", 0, 8, "x9", "p", None, None),
    ], DOCUMENT_SCHEMA)
    unread = _log(
        spark, 12,
        ("a1", "ACK", 20, dict(offset=1, **POSITION)),
        ("k1", "COMMIT", 75, dict(offset=1, groupId="g", **POSITION)),
        ("k2b", "COMMIT", 80, dict(offset=2, groupId="g", **POSITION)),
        ("k3", "COMMIT", 80, dict(offset=3, groupId="g", **POSITION)),
        ("c4", "CONSUME", 90, dict(offset=1, groupId="g", **POSITION)),
    )
    new = _log(
        spark, 0,
        ("k4", "COMMIT", 95, dict(offset=1, groupId="g", **POSITION)),
        # Its SEND is stored at another position, but this log locates it anew.
        ("s9", "SEND", 900, dict(topic="t", correlationId="x9")),
        ("c9", "CONSUME", 950, dict(offset=8, groupId="g", **POSITION)),
        ("c10", "CONSUME", 960, dict(offset=9, groupId="g", **POSITION)),
    )
    messages = records_df(spark, [message("t", 0, 9, at(900), [("correlationId", b"x9")])])
    run = lambda: batch.resume_batch([unread, new], messages, stored, scratch)
    first = run()
    found = {r.id: (r.offset, r.correlationId, r.durationMs) for r in first.collect()}
    assert found == {
        "s1": (1, "x1", None), "c1": (1, "x1", 50), "c2": (2, "x2", None), "k2": (2, "x2", 10), "c3": (3, "x3", None),
        "a1": (1, "x1", 20), "k1": (1, "x1", 25), "k2b": (2, None, None), "k3": (3, None, None), "c4": (1, None, 90),
        "k4": (1, None, 5), "s9": (9, "x9", None), "c9": (8, None, None), "c10": (9, None, 60),
    }
    out = batch.BatchOutputs(scratch)
    outputs = lambda: [spark_rows(spark.read.parquet(path)) for path in (out.quarantine, out.enriched, out.archive)]
    before, written = spark_rows(first), outputs()
    assert [sum(rows.values()) for rows in written] == [2, 9, 9]
    assert spark_rows(run()) == before
    assert outputs() == written
    assert sinks.latest_version(spark, out.current).endswith("v00000002")


def test_equals_reference_sql_and_a_second_run_changes_nothing(spark, data_dir, scratch):
    for folder in ("sf0.001", "odd"):
        tables, out = f"{data_dir}/{folder}", f"{scratch}/{folder}"
        df = jobs.trace_aggregation_resume(spark, tables, out)
        got = spark_rows(df)
        want = duck_rows(duckdb_over(tables), RESUMED_CURRENT_TRACES_SQL, df.columns)
        assert not diff(got, want), diff(got, want)
        assert spark_rows(jobs.trace_aggregation_resume(spark, tables, out)) == got
