"""Join helpers for keys in which null is a value of its own."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on equal keys, a null matching a null; the key columns appear once."""
    prefixed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_r_" + k))
    joined = left.join(prefixed, cond, how)
    if how in ("left", "inner", "left_outer"):
        return joined.drop(*["_r_" + k for k in keys])
    merged = [F.coalesce(F.col(k), F.col("_r_" + k)).alias(k) if k in keys else F.col(k) for k in left.columns]
    rest = [c for c in right.columns if c not in keys]
    return joined.select(*merged, *rest)
