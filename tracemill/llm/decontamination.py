"""Finding benchmark items inside documents.

Every window of a document that is as long as a benchmark item gets a SimHash
fingerprint of its weighted word shingles. An index over blocks of the
fingerprints' bits returns every item within a Hamming radius of the window,
and the exact weighted similarity of the shingles decides. A document shorter
than an item is one window, as it can be that item with a few words missing.

A window can only reach the similarity if that share of its weight lies on
shingles that some item has, so fingerprints are made for those windows alone;
this leaves out no match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tracemill.llm.arrays import SIGNS_AND_SPACES, blocks, find_words, mix, word_hashes, word_runs

SHINGLE_WORDS, SIMILARITY, RADIUS = 5, 0.8, 20
BITS, BLOCK_BITS = 64, 8
ITEMS_PER_PASS = 5_000

#: Which values of a block are close enough to which.
_CLOSE = np.bitwise_count((np.arange(256)[:, None] ^ np.arange(256)[None]).astype(np.uint8)) <= RADIUS // (BITS // BLOCK_BITS)

LEAKS = "array<struct<item:int, similarity:double, first_word:int, n_words:int>>"


class Items(NamedTuple):
    """Benchmark items of one length, in shingles, ready to be searched for.

    near[b][v] tells which items are close to value v in block b of their bits.
    """

    length: int
    number: np.ndarray
    shingles: list[dict[int, float]]
    fingerprint: np.ndarray
    near: np.ndarray


class Index(NamedTuple):
    """Items whose shingles have one width: their distinct shingles and weights, and the items by length."""

    width: int
    known: np.ndarray
    weight: np.ndarray
    by_length: list[Items]


def votes(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Each shingle's weight for or against each bit."""
    bits = np.unpackbits(mix(values).view(np.uint8).reshape(-1, 8), axis=1)
    return np.where(bits, weight[:, None], -weight[:, None])


def fingerprints(summed: np.ndarray) -> np.ndarray:
    return np.packbits(summed > 1e-9, axis=1).view(np.uint64).ravel()


def _text_runs(texts: list[str], width: int) -> list[np.ndarray]:
    out = []
    for block in blocks(pc.utf8_lower(pa.array(texts, pa.string()))):
        words = find_words(block, SIGNS_AND_SPACES)
        values, at = word_runs(word_hashes(block, words), words.row, width)
        out += [values[words.row[at] == k] for k in range(block.last - block.first)]
    return out


def index_items(texts: list[str], first_number: int = 0) -> list[Index]:
    """Indexes items by shingle width: SHINGLE_WORDS, or all words of a shorter item.

    A shingle weighs 1 / (number of items that have it), so wording that many
    items share counts for little. Items without words can't be found.
    """
    counts = [len(v) for v in _text_runs(texts, 1)]
    out = []
    for width in sorted({min(c, SHINGLE_WORDS) for c in counts if c}):
        number = np.array([k for k, c in enumerate(counts) if min(c, SHINGLE_WORDS) == width])
        runs = _text_runs([texts[k] for k in number], width)
        known, shared = np.unique(np.concatenate([np.unique(r) for r in runs]), return_counts=True)
        weight = 1.0 / shared
        of = [weight[np.searchsorted(known, r)] for r in runs]
        marks = np.concatenate([fingerprints(votes(r, w).sum(axis=0)[None]) for r, w in zip(runs, of)])
        lengths, by_length = np.array([len(r) for r in runs]), []
        for length in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == length)
            near = np.stack([_CLOSE[:, part] for part in marks[own].view(np.uint8).reshape(len(own), -1).T])
            by_length.append(Items(length, number[own] + first_number, [dict(zip(runs[k].tolist(), of[k].tolist())) for k in own], marks[own], near))
        out.append(Index(width, known, weight, by_length))
    return out


def items_within(items: Items, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in marks, place in items) at most RADIUS bits apart.

    Of so few differing bits at least one block holds no more than its even
    share, and the index lists the items that close in each block.
    """
    parts = marks.view(np.uint8).reshape(len(marks), -1)
    window, item = np.nonzero(np.logical_or.reduce([items.near[b][parts[:, b]] for b in range(parts.shape[1])]))
    close = np.bitwise_count(items.fingerprint[item] ^ marks[window]) <= RADIUS
    return window[close], item[close]


def _leaks_of_row(index: Index, values: np.ndarray, weight: np.ndarray, known: np.ndarray) -> list[tuple[int, float, int, int]]:
    """The best window of each item that the shingles of one document hold."""
    total, shared = np.concatenate([[0], np.cumsum(weight)]), np.concatenate([[0], np.cumsum(weight * known)])
    ballots, out = None, []
    for items in index.by_length:
        n = min(items.length, len(values))
        starts = np.flatnonzero(shared[n:] - shared[:-n] >= (SIMILARITY - 1e-9) * (total[n:] - total[:-n]))
        if not len(starts):
            if n == len(values):
                break  # longer items would get the same window
            continue
        if ballots is None:
            ballots = np.concatenate([np.zeros((1, BITS)), np.cumsum(votes(values, weight), axis=0)])
        best: dict[int, tuple[float, int]] = {}
        for window, k in zip(*(x.tolist() for x in items_within(items, fingerprints(ballots[starts + n] - ballots[starts])))):
            start, item = int(starts[window]), items.shingles[k]
            held = dict(zip(values[start : start + n].tolist(), weight[start : start + n].tolist()))
            common = sum(w for v, w in held.items() if v in item)
            similarity = common / (sum(held.values()) + sum(item.values()) - common)
            if similarity >= SIMILARITY and similarity > best.get(k, (0.0, 0))[0]:
                best[k] = (similarity, start)
        out += [(int(items.number[k]), s, start, n + index.width - 1) for k, (s, start) in sorted(best.items())]
    return out


def _find_leaks(indexes: list[Index]):
    def leaks(texts: pa.Array) -> pa.Array:
        out: list[list[tuple]] = []
        for block in blocks(pc.utf8_lower(texts)):
            words = find_words(block, SIGNS_AND_SPACES)
            hashes = word_hashes(block, words)
            found: list[list[tuple]] = [[] for _ in range(block.last - block.first)]
            for index in indexes:
                values, at = word_runs(hashes, words.row, index.width)
                rows = words.row[at]
                place = np.minimum(np.searchsorted(index.known, values), len(index.known) - 1)
                known = index.known[place] == values
                for row in np.unique(rows[known]).tolist():
                    a, b = np.searchsorted(rows, [row, row + 1])
                    found[row] += _leaks_of_row(index, values[a:b], np.where(known[a:b], index.weight[place[a:b]], 1.0), known[a:b])
            out += found
        kind = pa.list_(pa.struct([("item", pa.int32()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        return pa.array([[dict(zip(("item", "similarity", "first_word", "n_words"), x)) for x in row] for row in out], kind)

    return F.arrow_udf(leaks, LEAKS)


def leaked_items(text: Column, items: list[str]) -> Column:
    """An array of the benchmark items (their places in the list) that a text holds.

    Case and ASCII punctuation don't count. A null text holds none. Items are searched ITEMS_PER_PASS at a time.
    """
    passes = [_find_leaks(index_items(items[k : k + ITEMS_PER_PASS], k))(text) for k in range(0, len(items), ITEMS_PER_PASS)]
    return F.concat(*passes) if passes else F.array().cast(LEAKS)


def benchmark_items(benchmark: DataFrame) -> list[tuple[int, str]]:
    """The benchmark as a list of (item_id, text): a query set, which is small next to any corpus."""
    return sorted(((r.item_id, r.text or "") for r in benchmark.select("item_id", "text").distinct().collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity, first_word and n_words for each item found in each document."""
    items = benchmark_items(benchmark)
    ids = F.array(*[F.lit(i).cast("long") for i, _ in items]) if items else F.array().cast("array<long>")
    found = docs.select("doc_id", F.explode(leaked_items(F.col("text"), [t for _, t in items])).alias("leak"))
    return found.select("doc_id", ids[F.col("leak.item")].alias("item_id"), "leak.similarity", "leak.first_word", "leak.n_words")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    return docs.where(F.size(leaked_items(F.col("text"), [t for _, t in benchmark_items(benchmark)])) == 0)
