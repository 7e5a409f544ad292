"""Run one job over a folder of stored tables from the command line.

    python -m tracemill JOB TABLES_DIR [--out PATH] [--master URL] [--show N]

JOB is any function of ``tracemill.plans.jobs`` or a continuous job of
``tracemill.streaming.jobs`` taking (spark, tables_dir). The result is
written as Parquet to --out, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from tracemill.plans import jobs
from tracemill.session import build_session
from tracemill.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, f in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(f).parameters)
            if f.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = f
    found.pop("enrichment", None)
    found.pop("output_dir", None)
    return found


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="tracemill", description="Run a tracemill job over stored tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
