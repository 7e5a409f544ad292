"""Look traces up by field values, oldest first.

A row matches when each named field, as text (numbers in plain decimal),
equals the given value exactly; a null field never matches. Rows are
numbered ``seq`` from 1 in order of date (as an instant), id, trace-log
partition and trace-log offset, without a limit.

The numbering is computed without gathering the result in one task: rows are
bucketed by the minute of their date, each bucket is numbered on its own, and
a bucket's first number comes from a running sum over the per-bucket counts
(one small row per minute that has matches).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.time import instant_micros

SEARCHABLE = ("id", "type", "topic", "partition", "offset", "correlationId", "clientId", "groupId")
RESULT_COLUMNS = [
    "seq",
    "id",
    "type",
    "date",
    "topic",
    "partition",
    "offset",
    "correlationId",
    "clientId",
    "groupId",
    "durationMs",
]
_MICROS_PER_MINUTE = 60_000_000


def numbered(rows: DataFrame, order: Sequence[Column], bucket: Column, name: str = "seq") -> DataFrame:
    """Numbers rows 1, 2, ... in ``order``; ``bucket`` must not decrease along it."""
    b = rows.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_start"
        ),
    )
    local = b.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return local.join(starts, "_bucket").withColumn(name, (F.col("_start") + F.col("_r")).cast("int")).drop(
        "_bucket", "_r", "_start"
    )


def _matches(field: str, value: str) -> Column:
    if field not in SEARCHABLE:
        raise ValueError(f"cannot search on field {field!r}")
    return F.coalesce(F.col(field).cast("string") == F.lit(value), F.lit(False))


def search_by_fields(rows: DataFrame, criteria: Sequence[tuple[str, str]]) -> DataFrame:
    """Every row whose fields all equal their values, numbered oldest first."""
    if "durationMs" not in rows.columns:
        rows = rows.withColumn("durationMs", F.lit(None).cast("long"))
    cond = F.lit(True)
    for field, value in criteria:
        cond = cond & _matches(field, value)
    hits = rows.filter(cond).withColumn("_us", instant_micros("date"))
    order = [F.col("_us"), F.col("id"), F.col("src_partition"), F.col("src_offset")]
    bucket = F.floor(F.col("_us") / F.lit(_MICROS_PER_MINUTE))
    return numbered(hits, order, bucket).select(*RESULT_COLUMNS)


def search_by_field(rows: DataFrame, field: str, value: str) -> DataFrame:
    """Every row whose field equals the value, numbered oldest first."""
    return search_by_fields(rows, [(field, value)])
