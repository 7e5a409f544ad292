"""Equi-join with a symmetric time window, partitioned by key and time bucket.

Pairs rows whose keys are equal and whose times differ by at most ``window``,
both ends inclusive. Joining on the key alone would send every row of a busy
key (a reused correlation id, a hot position) to one task and compare all of
its rows with each other. Here time is cut into buckets of twice the window:
each left row sits in the one bucket holding its time, and each right row is
copied into the one or two buckets its window [t - w, t + w] touches. A
matching pair therefore meets in exactly one bucket, so every pair is found
exactly once, and a left row without partner survives a left join exactly
once. A busy key is spread over as many tasks as it has buckets, and rows are
compared only with rows of neighbouring buckets.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = "_time_bucket"


def time_bucket(time: str, window_us: int) -> Column:
    """The bucket of twice the window that holds a time."""
    return F.floor(F.unix_micros(F.col(time)) / (2 * window_us + 1))


def time_buckets_around(time: str, window_us: int) -> Column:
    """The one or two buckets that hold every time within the window."""
    us = F.unix_micros(F.col(time))
    return F.sequence(*(F.floor((us + side * window_us) / (2 * window_us + 1)) for side in (-1, 1)))


def window_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    window_us: int,
    how: str = "inner",
) -> DataFrame:
    """Joins ``left`` to ``right`` on equal keys and times within the window.

    ``on`` lists (left column, right column) pairs; the two frames must not
    share column names. ``how`` is "inner" or "left". A null key matches
    nothing.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    if window_us < 0:
        raise ValueError("window must not be negative")
    lb, rb = _BUCKET + "_l", _BUCKET + "_r"
    lhs = left.withColumn(lb, time_bucket(left_time, window_us))
    rhs = right.withColumn(rb, F.explode(time_buckets_around(right_time, window_us)))
    cond = [F.col(a) == F.col(b) for a, b in on]
    cond.append(F.col(lb) == F.col(rb))
    cond.append(F.abs(F.unix_micros(F.col(left_time)) - F.unix_micros(F.col(right_time))) <= window_us)
    joined = lhs.join(rhs, on=cond, how=how)
    return joined.drop(lb, rb)
