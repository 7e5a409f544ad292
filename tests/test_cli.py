"""The command-line runner."""

import pytest

from tracemill.__main__ import available_jobs, main


def test_every_batch_and_continuous_job_is_available():
    names = set(available_jobs())
    assert {"decode_traces", "enrich_all", "trace_aggregation_batch", "trace_aggregation_stream", "stream_commit"} <= names
    assert "enrichment" not in names and "output_dir" not in names


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    out = f"{scratch}/decoded"
    main(["decode_traces", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
