"""Running totals over groups of any size.

A window over a whole group would sort the group in one task. Here the group is
cut into chunks that follow one another in the order wanted: totals run inside
each chunk, and a chunk starts from the sum of those before it, which takes only
one small row per chunk.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.operators.keys import null_safe_join

#: Message offsets that agree on all but this many bits form one chunk.
OFFSETS_PER_CHUNK_BITS = 20


def running_total(rows: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column | str], amount: Column, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over a group's rows up to and including each row.

    ``chunk`` must not decrease along ``order``. A null key is a value of its own.
    """
    cut = rows.withColumns({"_chunk": chunk, "_amount": amount})
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*keys, "_chunk").agg(F.sum("_amount").alias("_sum"))
    starts = starts.select(*keys, "_chunk", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumn("_sum", F.sum("_amount").over(inside))
    return null_safe_join(summed, starts, [*keys, "_chunk"]).withColumn(name, F.col("_start") + F.col("_sum")).drop("_chunk", "_amount", "_sum", "_start")
