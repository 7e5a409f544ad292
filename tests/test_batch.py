"""Whole runs: idempotent outputs and replays."""

import glob
import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tracemill.plans import batch, jobs
from tracemill.sources import records as record_source
from tracemill.sources import sinks


def test_batch_rerun_changes_nothing(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    run = jobs.enrichment(spark, tables)
    stored = record_source.read_stored_traces(spark, tables)
    first = spark_rows(batch.run_batch(run.records, run.messages, stored, scratch))
    out = batch.BatchOutputs(scratch)
    snapshot = {p: spark_rows(spark.read.parquet(p)) for p in (out.archive, out.enriched, out.quarantine)}
    second = spark_rows(batch.run_batch(run.records, run.messages, stored, scratch))
    assert first == second
    for p, rows in snapshot.items():
        assert spark_rows(spark.read.parquet(p)) == rows
    assert sum(first.values()) == jobs.merge_current_traces(spark, tables).count()


def test_archive_replay_adds_nothing(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    traces = jobs.decode_traces(spark, tables)
    path = scratch + "/archive"
    sinks.append_archive(traces.filter(F.col("src_offset") % 2 == 0), path)
    sinks.append_archive(traces, path)
    sinks.append_archive(traces, path)
    archived = sinks.read_archive(spark, path)
    assert archived.count() == traces.count()
    assert archived.select("src_partition", "src_offset").distinct().count() == traces.count()


def test_published_records_are_keyed_by_position(spark, data_dir):
    import json

    tables = f"{data_dir}/sf0.001"
    rows = jobs.publish_enriched_traces(spark, tables).collect()
    assert len(rows) == jobs.enrich_all(spark, tables).count()
    for r in rows[:200]:
        value, key = json.loads(r.value), json.loads(r.key)
        assert r.topic == "_aggregatedTrace"
        assert set(key) <= {"topic", "partition", "offset", "groupId"}
        assert ("groupId" in key) == (value["type"] == "COMMIT" and "groupId" in value)
        assert all(v is not None for v in value.values())


def test_tables_of_random_ids_are_written_compactly(spark, scratch):
    rows = spark.range(2000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    path = sinks.write_version(rows, f"{scratch}/table")
    size = sum(os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet"))
    assert spark.read.parquet(path).count() == 2000 and size < 2000 * 50
