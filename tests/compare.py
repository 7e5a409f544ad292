"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("trace_records", "topic_messages", "trace_documents", "trace_backlog", "events")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns) -> Counter:
    pdf = pdf[list(columns)].astype(object)
    return Counter(tuple(_norm(x) for x in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in data)


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    only_s = spark_counter - duck_counter
    only_d = duck_counter - spark_counter
    if not only_s and not only_d:
        return ""
    lines = [f"spark-only {sum(only_s.values())}, sql-only {sum(only_d.values())}"]
    lines += ["  S " + repr(r) for r in list(only_s)[:limit]]
    lines += ["  D " + repr(r) for r in list(only_d)[:limit]]
    return "\n".join(lines)
