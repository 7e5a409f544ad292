"""Vectorised scanning of text columns inside Arrow tasks.

A block of texts is handled as one byte array with document offsets. Words are
runs of bytes other than space and \\t to \\r; their 64-bit hashes come from
differences of one running polynomial sum, so no text is split into strings.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is scanned at once. Scanning takes about fifty times as much memory, which the worker then keeps.
BLOCK_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes between words: white space, or all ASCII characters but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True
SIGNS_AND_SPACES = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])


class Block(NamedTuple):
    """Rows first to last of a batch: their UTF-8 bytes, and where each row's bytes start (one more entry than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word places in a block: byte start and end, and the number of the row each word is in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a string column (null: empty) into blocks of whole rows of about block_bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: Block, between: np.ndarray = SPACES) -> Words:
    """The words of every row; no word crosses rows."""
    solid = ~between[block.data]
    if not solid.size:
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(solid))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, np.searchsorted(block.offsets, start, side="right") - 1)


_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < length:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(max(length, 1), base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def running_sum(data: np.ndarray) -> np.ndarray:
    """Running polynomial sum of the bytes, one entry longer than data; see span_hash."""
    up, _ = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return total


def span_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans from start to end; equal bytes give equal hashes."""
    _, down = _power_table(len(total))
    return mix((total[end] - total[start]) * down[start])


def word_hashes(block: Block, words: Words, lower: bool = True) -> np.ndarray:
    """A hash for each word, with A-Z lower-cased first unless told otherwise."""
    return span_hash(running_sum(_LOWER[block.data] if lower else block.data), words.start, words.end)


def word_runs(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of width words inside a row, and the number of each run's first word."""
    out = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for k in range(width if len(out) else 0):
        out = mix(out * np.uint64(3) + hashes[k : k + len(out)])
    at = np.flatnonzero(row[: len(out)] == row[width - 1 :]) if len(out) else np.zeros(0, np.int64)
    return out[at], at


def shingles(hashes: np.ndarray, row: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of width words, and their rows.

    A row of fewer words gives one shingle of all its words; a row without
    words gives none.
    """
    values, at = word_runs(hashes, row, width)
    counts = np.bincount(row, minlength=n_rows)
    firsts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    few = np.zeros(len(short), dtype=np.uint64)
    for k in range(width - 1):
        more = counts[short] > k
        few[more] = mix(few[more] * np.uint64(3) + hashes[firsts[short[more]] + k])
    few = mix(few + counts[short].astype(np.uint64))
    values, rows = np.concatenate([values, few]), np.concatenate([row[at], short])
    if len(short):
        order = np.argsort(rows, kind="stable")
        values, rows = values[order], rows[order]
    return values, rows


def distinct_by_row(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row in ascending order; row must ascend."""
    values = values.copy()
    bounds = np.flatnonzero(np.diff(row)) + 1
    for a, b in zip([0, *bounds.tolist()], [*bounds.tolist(), len(row)]):
        values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[keep], row[keep]


def lists(values: np.ndarray, row: np.ndarray, n_rows: int) -> pa.Array:
    """One list of longs for each row, from values whose rows ascend."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n_rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))
