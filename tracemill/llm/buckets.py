"""Packed exchange of many small numbers.

A task packs its keys, and numbers that go with them, into one binary row for
each bucket of keys; Spark then brings the rows of a bucket together. That
costs a few bytes a key where a row for each would cost dozens.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

#: Keys that a task gathers before it combines and sends them.
KEYS_AT_ONCE = 2_000_000


def sum_by_key(keys: np.ndarray, *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in ascending order, and the sums of their numbers."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(n[order], first) if len(keys) else n for n in numbers)


def pack(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each bucket that has keys: its number, and the keys and columns as bytes."""
    bucket = ((keys >> np.uint64(7)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
    used = [b for b, part in enumerate(parts) if len(part)]
    packed = {"keys": keys} | columns
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array([c[parts[b]].tobytes() for b in used], pa.binary()) for c in packed.values())], ["bucket", *packed])


def unpack(table: pa.Table, **kinds: str) -> list[np.ndarray]:
    """The columns of a bucket's rows, one after the other."""
    return [np.concatenate([np.frombuffer(v.as_py(), dtype=kind) for v in table[name]] or [np.zeros(0, kind)]) for name, kind in kinds.items()]
