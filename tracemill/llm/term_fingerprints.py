"""Document fingerprints from the terms of a middle frequency band.

Terms that hardly any document has, and those that very many have, say little
about which text this is; a fingerprint uses only terms whose document
frequency lies in a band. The distinct ones are hashed once for each of several
randomised parts of that lexicon. An edit changes the hash of a part only if a
term of the part comes or goes, so copies still agree in many parts.

How much of the lexicon a part takes depends on the number of terms in the
text, so that about one or two of them fall into each part; hashes for the next
smaller parts are added, for texts whose sizes lie on either side of a step.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tracemill.llm.arrays import blocks, distinct_by_row, find_words, mix, word_hashes
from tracemill.llm.buckets import KEYS_AT_ONCE, pack, sum_by_key, unpack

#: The band, as shares of all documents that have the term.
RAREST, COMMONEST = 1 / 2000, 1 / 20
PARTS = 32
_SALT = mix(np.arange(1, PARTS + 1, dtype=np.uint64))


def _send_frequencies(buckets: int):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        waiting = 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                words = find_words(block)
                terms, _ = distinct_by_row(word_hashes(block, words), words.row)
                held.append((terms, np.ones(len(terms), np.int64)))
                waiting += len(terms)
                if waiting > KEYS_AT_ONCE:
                    held, waiting = [sum_by_key(*map(np.concatenate, zip(*held)))], 0
                    if len(held[0][0]) > 2 * KEYS_AT_ONCE:
                        yield from pack(held[0][0], buckets, counts=held.pop()[1].astype("<u4"))
        if held:
            terms, counts = sum_by_key(*map(np.concatenate, zip(*held)))
            yield from pack(terms, buckets, counts=counts.astype("<u4"))

    return send


def _in_band(least: float, most: float):
    def keep(table: pa.Table) -> pa.Table:
        terms, counts = sum_by_key(*unpack(table, keys="<u8", counts="<u4"))
        return pa.table({"term": terms[(counts >= least) & (counts <= most)].view(np.int64)})

    return keep


def learn_band(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Hashes of the terms whose document frequency, counted over all docs (column text), lies in the band.

    As each term occurs in a share of at least rarest of the documents, there
    are at most (mean number of distinct words in a document) / rarest of them.
    """
    total = docs.count()
    sent = docs.select("text").mapInArrow(_send_frequencies(total // 50_000 + 1), "bucket int, keys binary, counts binary")
    terms = sent.groupBy("bucket").applyInArrow(_in_band(max(2.0, rarest * total), max(2.0, commonest * total)), "term long").toArrow()
    return np.sort(terms["term"].to_numpy().view(np.uint64))


def _hash_parts(terms: np.ndarray, level: int) -> np.ndarray:
    """A 16-bit hash of the terms in each part; 0 where there are none. Each level halves the parts."""
    drawn = mix(terms[:, None] ^ _SALT[None])
    own = drawn < np.uint64((1 << 64) - 1 >> level)
    summed = np.where(own, mix(drawn), np.uint64(0)).sum(axis=0)
    return np.where(own.any(axis=0), (summed >> np.uint64(48)) | np.uint64(1), np.uint64(0)).astype(">u2")


def fingerprint_texts(texts: pa.Array, band: np.ndarray) -> list[str]:
    """A fingerprint for each text: a letter for the level, then PARTS hashes for it and for the next.

    A text with fewer than three terms of the band uses all its words. Null and
    empty texts share the fingerprint without any hash.
    """
    out = []
    for block in blocks(texts):
        words = find_words(block)
        terms, row = distinct_by_row(word_hashes(block, words), words.row)
        inside = band[np.minimum(np.searchsorted(band, terms), len(band) - 1)] == terms if len(band) else np.zeros(len(terms), bool)
        ends = np.searchsorted(row, np.arange(block.last - block.first + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            own = terms[a:b][inside[a:b]]
            own = own if len(own) >= 3 else terms[a:b]
            level = max(0, len(own).bit_length() - 1)
            out.append(chr(97 + level) + _hash_parts(own, level).tobytes().hex() + _hash_parts(own, level + 1).tobytes().hex())
    return out


def likeness(a: str, b: str) -> float:
    """The share of parts in which two fingerprints agree, of those in which either has terms (0 to 1)."""
    if a == b:
        return 1.0
    step, half = ord(a[0]) - ord(b[0]), 4 * PARTS
    if abs(step) > 1:
        return 0.0
    at = {0: (1, 1), 1: (1, 1 + half), -1: (1 + half, 1)}[step]
    x, y = (np.frombuffer(bytes.fromhex(f[k : k + half]), ">u2") for f, k in zip((a, b), at))
    used = (x != 0) | (y != 0)
    return float(((x == y) & used).sum() / used.sum()) if used.any() else 0.0


def fingerprint(text: Column, band: np.ndarray) -> Column:
    """The fingerprint of each text; see fingerprint_texts."""
    return F.arrow_udf(lambda texts: pa.array(fingerprint_texts(texts, band), pa.string()), "string")(text)
