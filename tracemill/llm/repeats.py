"""Removing passages that occur more than once, down to the byte.

A byte goes if it lies in a string of LENGTH bytes that also starts elsewhere.
Comparing every such string (window) with all others would mean moving the
corpus many times over. Instead each window is represented by the smallest hash
among its half-length pieces, its anchor: equal windows have equal anchors at
equal places, and neighbouring windows mostly share one. So a run of windows
with one anchor is compared as a whole:

1. An anchor that occurs once proves its windows unique.
2. A run of windows that occurs twice, byte for byte, repeats as a whole.
3. Where an anchor recurs but the runs around it differ, as at the ends of a
   copied passage, the run's windows are compared one by one.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tracemill.llm.arrays import Block, blocks, running_sum, span_hash
from tracemill.llm.buckets import pack, unpack
from tracemill.llm.neighbours import in_pieces
from tracemill.llm.workspace import Workspace

LENGTH = 200
ENTRIES_AT_ONCE, BYTES_PER_BUCKET = 1_000_000, 40_000_000
#: What became of a run of windows.
ALONE, REPEATED, OPEN = 0, 1, 2

_ENTRY = {"keys": "<u8", "runs": "<u8", "ids": "<i8", "starts": "<u4", "sizes": "<u4", "states": "u1"}
_SENT = "bucket int, " + ", ".join(f"{c} binary" for c in _ENTRY)
_FOUND = "doc_id long, open boolean, starts binary, sizes binary, states binary"

Entries = dict[str, np.ndarray]


#: Numbers that mostly have high bytes of 0. Lying together, these cost nearly nothing once compressed.
_SMALL = ("ids", "starts", "sizes")


def _high_bytes_apart(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The same entries with the small numbers stored byte by byte: all lowest bytes first, all highest last."""
    for name in _SMALL:
        width = np.dtype(_ENTRY[name]).itemsize
        apart = [np.frombuffer(v.as_py(), np.uint8).reshape(-1, width).T.tobytes() for v in batch[name]]
        batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(apart, pa.binary()))
    return batch


def _entries(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The columns of a bucket's rows, as packed by _high_bytes_apart."""
    small = {n: [np.frombuffer(v.as_py(), np.uint8).reshape(np.dtype(_ENTRY[n]).itemsize, -1).T.copy().view(_ENTRY[n]).ravel() for v in table[n]] for n in names if n in _SMALL}
    return [np.concatenate(small[n] or [np.zeros(0, _ENTRY[n])]) if n in small else unpack(table, **{n: _ENTRY[n]})[0] for n in names]


def anchored_runs(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with one anchor: anchor hash, hash of all its bytes, row, first window and number of windows."""
    half, total = length // 2, running_sum(block.data)
    starts = np.arange(len(block.data) - half + 1)
    none = np.zeros(0, np.int64)
    if len(block.data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    hashes = span_hash(total, starts, starts + half)
    # The low bits hold the place, so that of equal hashes the leftmost counts.
    bits = np.uint64(len(hashes).bit_length())
    least = (hashes >> bits << bits) | starts.astype(np.uint64)
    reach, wanted = 1, length - half + 1
    while 2 * reach <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(block.data) - length + 1], least[wanted - reach :][: len(block.data) - length + 1])
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    inside = np.flatnonzero(row[: len(anchor)] == row[length - 1 :])
    if not len(inside):
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    new = np.concatenate([[True], (anchor[inside][1:] != anchor[inside][:-1]) | (row[inside][1:] != row[inside][:-1])])
    first = inside[new]
    last = inside[np.concatenate([new[1:], [True]])]
    return hashes[anchor[first]], span_hash(total, first, last + length), row[first], first, last - first + 1


def judge(e: Entries) -> tuple[np.ndarray, np.ndarray]:
    """The state of each entry, and which entries must be seen by other tasks.

    Entries with a state from an earlier judgement keep it, except that a
    repeated run becomes OPEN too if its anchor has other runs, since those
    must be compared with it. Two entries for each anchor are enough to tell
    others all they need.
    """
    order = np.lexsort((e["runs"], e["keys"]))
    keys, runs, before = e["keys"][order], e["runs"][order], e["states"][order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new_run = new_key | np.concatenate([[True], runs[1:] != runs[:-1]])
    of_key, of_run = np.cumsum(new_key) - 1, np.cumsum(new_run) - 1
    n_runs = np.bincount(of_key[new_run])[of_key]
    size = np.bincount(of_run)[of_run]
    mixed = (n_runs > 1) | (np.bincount(of_key, weights=before & OPEN)[of_key] > 0) & (np.bincount(of_key)[of_key] > 1)
    states = before | np.where(size > 1, REPEATED, 0) | np.where(mixed & (new_run | (size == 1)), OPEN, 0)
    first = np.flatnonzero(new_key)
    last = np.concatenate([first[1:], [len(keys)]]) - 1
    sent = np.zeros(len(keys), bool)
    sent[first] = sent[last] = True
    out, told = np.empty(len(keys), np.uint8), np.empty(len(keys), bool)
    out[order], told[order] = states, sent
    return out, told


def _join(parts: list[Entries]) -> Entries:
    return {c: np.concatenate([p[c] for p in parts]) for c in _ENTRY}


def _by_document(e: Entries, states: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Sends what was found to the documents; such rows have no keys of their own."""
    of = states > 0
    for batch in pack(e["ids"][of].view(np.uint64), buckets, starts=e["starts"][of], sizes=e["sizes"][of], states=states[of]):
        n = batch.num_rows
        columns = dict(zip(batch.schema.names, batch.columns))
        found = [columns["bucket"], pa.array([b""] * n, pa.binary()), pa.array([b""] * n, pa.binary()), columns["keys"], columns["starts"], columns["sizes"], columns["states"]]
        yield _high_bytes_apart(pa.RecordBatch.from_arrays(found, ["bucket", *_ENTRY]))


def _flush(parts: list[Entries], buckets: int) -> Iterator[pa.RecordBatch]:
    e = _join(parts)
    if len(e["keys"]):
        states, sent = judge(e)
        yield from _by_document(e, np.where(sent, 0, states).astype(np.uint8), buckets)
        yield from map(_high_bytes_apart, pack(e["keys"][sent], buckets, **{c: (states if c == "states" else e[c])[sent] for c in _ENTRY if c != "keys"}))


def _judge_bucket(buckets: int):
    def found(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.greater(pa.compute.binary_length(table["keys"]), 0))
        known = table.filter(pa.compute.equal(pa.compute.binary_length(table["keys"]), 0))
        batches = known.select(["bucket", *_ENTRY]).to_batches()
        if own.num_rows:
            e = dict(zip(_ENTRY, _entries(own, *_ENTRY)))
            batches += _by_document(e, judge(e)[0], buckets)
        schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in _ENTRY)])
        return pa.Table.from_batches([b.cast(schema) for b in batches], schema)

    return found


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document of a bucket, with all that was found in it."""
    ids, starts, sizes, states = _entries(table, "ids", "starts", "sizes", "states")
    order = np.argsort(ids, kind="stable")
    cuts = np.flatnonzero(np.diff(ids[order])) + 1
    parts = [p for p in np.split(order, cuts) if len(p)]
    return pa.table({"doc_id": pa.array([ids[p[0]] for p in parts], pa.int64()), "open": pa.array([bool((states[p] & OPEN).any()) for p in parts], pa.bool_()), **{n: pa.array([c[p].tobytes() for p in parts], pa.binary()) for n, c in (("starts", starts), ("sizes", sizes), ("states", states))}})


def _compare(sent: DataFrame, buckets: int) -> DataFrame:
    """What repeats or stays open, by document."""
    return sent.groupBy("bucket").applyInArrow(_judge_bucket(buckets), _SENT).groupBy("bucket").applyInArrow(_gather, _FOUND)


def _send_runs(length: int, buckets: int):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Entries] = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                keys, runs, row, first, n = anchored_runs(block, length)
                parts.append({"keys": keys, "runs": runs, "ids": ids[block.first + row], "starts": (first - block.offsets[row]).astype("<u4"), "sizes": n.astype("<u4"), "states": np.zeros(len(keys), np.uint8)})
                if sum(len(p["keys"]) for p in parts) > ENTRIES_AT_ONCE:
                    yield from _flush(parts, buckets)
                    parts = []
        if parts:
            yield from _flush(parts, buckets)

    return send


def _send_windows(length: int, buckets: int):
    """Every window of the open runs, as a run of its own."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Entries] = []
        for batch in batches:
            for doc_id, text, starts, sizes, states in zip(*(batch.column(k) for k in range(5))):
                starts, sizes, states = (np.frombuffer(c.as_py(), kind) for c, kind in ((starts, "<u4"), (sizes, "<u4"), (states, "u1")))
                open_ = states & OPEN > 0
                n, data = sizes[open_].astype(np.int64), np.frombuffer(text.as_py().encode(), np.uint8)
                if not len(n):
                    continue
                at = np.repeat(starts[open_].astype(np.int64) - np.cumsum(n) + n, n) + np.arange(n.sum())
                keys = span_hash(running_sum(data), at, at + length)
                parts.append({"keys": keys, "runs": keys, "ids": np.full(len(at), doc_id.as_py(), np.int64), "starts": at.astype("<u4"), "sizes": np.ones(len(at), "<u4"), "states": np.zeros(len(at), np.uint8)})
                if sum(len(p["keys"]) for p in parts) > ENTRIES_AT_ONCE:
                    yield from _flush(parts, buckets)
                    parts = []
        if parts:
            yield from _flush(parts, buckets)

    return send


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and repeated, the byte spans (start, end) of each document that go; documents without any are left out.

    docs needs distinct doc_ids, without nulls, and text; null texts count as
    empty. Spans are in order and apart from each other.
    """
    work = Workspace(docs.sparkSession, "repeats")
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    buckets = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_BUCKET) + 1
    runs = work.store(_compare(docs.mapInArrow(_send_runs(length, buckets), _SENT), buckets), "runs")
    opened = runs.where("open")
    windows = work.store(_compare(docs.join(opened, "doc_id").select("doc_id", "text", "starts", "sizes", "states").mapInArrow(_send_windows(length, buckets), _SENT), buckets), "windows")

    def merge(table: pa.Table) -> pa.Table:
        starts, sizes, states = unpack(table, starts="<u4", sizes="<u4", states="u1")
        again = states & REPEATED > 0
        order = np.argsort(starts[again], kind="stable")
        first, last = starts[again][order].astype(np.int64), (starts[again].astype(np.int64) + sizes[again] - 1 + length)[order]
        reach = np.maximum.accumulate(last)
        new = np.concatenate([[True], first[1:] > reach[:-1]]) if len(first) else np.zeros(0, bool)
        ends = reach[np.concatenate([new[1:], [True]])] if len(first) else reach
        spans = [{"start": a, "end": b} for a, b in zip(first[new].tolist(), ends.tolist())]
        return pa.table({"doc_id": table["doc_id"][:1], "repeated": pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    merged = runs.unionAll(windows).groupBy("doc_id").applyInArrow(merge, "doc_id long, repeated array<struct<start:long, end:long>>")
    return merged.where(F.size("repeated") > 0)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, repeated (the spans removed, or null) and kept (the bytes that stay) of every document."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts, kept = [(t.as_py() or "").encode() for t in batch.column(1)], []
            for text, spans in zip(texts, batch.column(2).to_pylist()):
                ends = [0, *(s["end"] for s in spans or ())]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans or ()), len(text)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t) for t in texts], pa.int64()), batch.column(2), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "repeated", "kept"])

    found = repeated_spans(docs, length)
    return docs.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left").mapInArrow(keep, "doc_id long, n_bytes long, repeated array<struct<start:long, end:long>>, kept binary")
