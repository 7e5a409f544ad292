"""Katz backoff language model over words.

Word and word-pair counts of the whole training text are discounted by
Good-Turing; what the discounts free is given to the next shorter history, with
backoff weights that make every distribution add up to exactly 1. The last step
is one unknown word, which gets what the word counts free.

All words and pairs are kept, in tables dealt out to buckets by hash, and texts
send their words and pairs there. Those that make up KEPT_SHARE of the training
tokens also go to every task, which spares the way to their bucket and keeps
buckets even. There are at most 1 / KEPT_SHARE of them whatever the corpus. In
packed columns a frequent word stands as its place among the frequent words, a
rare one as its hash.
"""

from __future__ import annotations

from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from tracemill.llm.arrays import blocks, find_words, mix, word_hashes
from tracemill.llm.buckets import KEYS_AT_ONCE, sum_by_key
from tracemill.llm.workspace import Workspace

KEPT_SHARE = 2.0**-20
#: Counts up to this are discounted.
DISCOUNTED = 5
KEYS_PER_BUCKET = 1_000_000

#: Set in every word's hash, and in no place among the frequent words.
RARE = np.uint64(1 << 63)
#: Stands for the end of a text, and as a history for its start.
END = np.uint64(0x8E0D0E0D0E0D0E0D)
_WORDS = "bucket int, word binary, counts binary"
_PAIRS = "bucket int, history binary, word binary, of_word binary, counts binary"
_HISTORIES = "bucket int, history binary, seen binary, shorter binary"
_SENT = "bucket int, first long, ids array<long>, keys binary, rows binary, sums binary"
_KINDS = {"counts": "<i8", "of_word": "<i8", "rows": "<i8", "seen": "<f8", "shorter": "<f8", "sums": "<f8"}


class Model(NamedTuple):
    """Frequent words and pairs with their log10 probabilities; see the module's text.

    whole tells by what the counts after each frequent word are divided.
    """

    tokens: int
    distinct: int
    total: int
    discounts: np.ndarray
    unknown: float
    words: np.ndarray
    word_counts: np.ndarray
    pair_discounts: np.ndarray
    whole: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_chances: np.ndarray

    def word_chance(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words that occur so often in training, without history."""
        counts = np.asarray(counts)
        kept = counts * self.discounts[np.minimum(counts, DISCOUNTED + 1)] / self.total
        return np.log10(np.where(counts > 0, kept, self.unknown))

    def shares(self, word: np.ndarray, of_word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Discounted counts of pairs, and the log10 probabilities of their second words without history."""
        return counts * self.pair_discounts[np.minimum(counts, DISCOUNTED + 1)], self.word_chance(_of_frequent(self.word_counts, word, of_word))


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes, all first bytes first, compressed: small or sorted ones take few bytes."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _spread(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size // 8).T).view(kind).ravel()


def _pack(home: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket that home gives numbers to, with the columns squeezed in their order."""
    bucket = ((home >> np.uint64(7)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
    used = [b for b, part in enumerate(parts) if len(part)]
    return pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32())} | {name: pa.array([_squeeze(c[parts[b]]) for b in used], pa.binary()) for name, c in columns.items()})


def _unpack(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Packed columns of all rows, one row after the other."""
    return [np.concatenate([np.zeros(0, kind), *(_spread(v.as_py(), kind) for v in table[name])]) for name in names for kind in [_KINDS.get(name, "<u8")]]


def _tokens(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Block by block: its first row, token hashes with an END after each row, and the rows."""
    for block in blocks(batch.column(column)):
        words, n = find_words(block), block.last - block.first
        tokens = np.full(len(words.row) + n, END)
        tokens[np.arange(len(words.row)) + words.row] = word_hashes(block, words) | RARE
        yield block.first, tokens, np.repeat(np.arange(n), np.bincount(words.row, minlength=n) + 1)


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in sorted_keys; -1 if it isn't."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _of_frequent(values: np.ndarray, words: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """The value of each frequent word, and otherwise's of the rare ones."""
    out, frequent = otherwise.copy(), words < RARE
    out[frequent] = values[words[frequent].astype(np.int64)]
    return out


def _with_history(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's history and the token, frequent ones as places in words."""
    tokens = np.concatenate([[END], tokens])
    at = _place(words, tokens)
    coded = np.where(at >= 0, at.astype(np.uint64), tokens)
    return coded[:-1], coded[1:]


def _pair_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A key for each pair: both places, or a hash if a word is rare."""
    keys = history << np.uint64(32) | word
    rare = np.flatnonzero((history | word) >= RARE)
    keys[rare] = mix(mix(history[rare]) * np.uint64(3) + word[rare]) | RARE
    return keys


def _homes(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """What picks each pair's bucket.

    That is the history if it is rare, so its pairs are together, or else the
    word if that is rare. No rare word has many pairs.
    """
    out = mix(history << np.uint64(32) | word)
    for rare in (word, history):
        np.copyto(out, rare, where=rare >= RARE)
    return out


def _sum_pairs(history: np.ndarray, word: np.ndarray, of_word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs by key, with their summed counts."""
    keys = _pair_keys(history, word)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    one = order[first]
    return history[one], word[one], of_word[one], np.add.reduceat(counts[order], first) if len(keys) else counts


def _gathered(parts: Iterable[tuple[np.ndarray, ...]], combine) -> Iterator[tuple[np.ndarray, ...]]:
    """The parts combined, in pieces that take the memory of KEYS_AT_ONCE keys with a count each."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        held.append(combine(*part))
        if _is_full(held):
            yield combine(*_joined(held))
    if held:
        yield combine(*_joined(held))


def _is_full(held: list[tuple[np.ndarray, ...]]) -> bool:
    return sum(len(column) for part in held for column in part) > 2 * KEYS_AT_ONCE


def _joined(held: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The columns of all parts; empties the list, so that nothing is held twice."""
    columns = list(zip(*held))
    held.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _send_words(buckets: int):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((tokens, np.ones(len(tokens), np.int64)) for batch in batches for _, tokens, _ in _tokens(batch, 0))
        for word, counts in _gathered(found, sum_by_key):
            yield _pack(word, buckets, word=word, counts=counts)

    return send


def _sum_words(table: pa.Table) -> pa.Table:
    """All words of a bucket with their counts, packed into one row."""
    word, counts = sum_by_key(*_unpack(table, "word", "counts"))
    return pa.table({"bucket": table["bucket"][:1], "word": [_squeeze(word)], "counts": [_squeeze(counts)]})


def _send_pairs(buckets: int, words: Broadcast, both_rare: bool):
    """Counts of the pairs of two rare words, sent to the second one's bucket, or of all others, sent to their own."""

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for _, tokens, _ in _tokens(batch, 0):
                history, word = _with_history(words.value, tokens)
                own = ((history & word) >= RARE) == both_rare
                yield history[own], word[own], np.zeros(own.sum(), np.int64), np.ones(own.sum(), np.int64)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for history, word, of_word, counts in _gathered(pairs(batches), _sum_pairs):
            home = word if both_rare else _homes(history, word)
            yield _pack(home, buckets, history=history, word=word, of_word=of_word, counts=counts)

    return send


def _finish_pairs(buckets: int):
    """Sums the pairs of a bucket, adds the counts of rare second words that are at home there, and packs them by their own bucket."""

    def finish(sent: pa.Table, words: pa.Table) -> pa.Table:
        history, word, of_word, counts = _sum_pairs(*_unpack(sent, "history", "word", "of_word", "counts"))
        known, of = _unpack(words, "word", "counts")
        open_ = np.flatnonzero((word >= RARE) & (of_word == 0))
        of_word[open_] = of[_place(known, word[open_])]
        return pa.Table.from_batches([_pack(_homes(history, word), buckets, history=history, word=word, of_word=of_word, counts=counts)])

    return finish


def _frequent(packed: DataFrame, least: float, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many keys occur 0, 1, 2 and more times, and the columns of those that occur at least so often."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                columns = dict(zip(names, _unpack(batch.slice(k, 1), *names)))
                of = np.bincount(np.minimum(columns["counts"], DISCOUNTED + 2), minlength=DISCOUNTED + 3)
                yield pa.RecordBatch.from_pydict({"of_counts": [of.tolist()]} | {n: [_squeeze(c[columns["counts"] >= least])] for n, c in columns.items()})

    found = packed.mapInArrow(find, "of_counts array<long>, " + ", ".join(f"{n} binary" for n in names)).toArrow()  # at most 1 / KEPT_SHARE keys
    return np.sum([np.zeros(DISCOUNTED + 3, np.int64), *found["of_counts"].to_pylist()], axis=0).astype(np.int64), _unpack(found, *names)


def _sum_histories(buckets: int, shared: Broadcast):
    """For each frequent history, the discounted counts of its pairs and the chances of their second words without history."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen, shorter = np.zeros((2, len(model.words)))
        for batch in batches:
            for k in range(batch.num_rows):
                history, word, of_word, counts = _unpack(batch.slice(k, 1), "history", "word", "of_word", "counts")
                frequent = history < RARE
                share, chance = model.shares(word[frequent], of_word[frequent], counts[frequent])
                at = history[frequent].astype(np.int64)
                seen += np.bincount(at, weights=share, minlength=len(seen))
                shorter += np.bincount(at, weights=10.0**chance, minlength=len(seen))
        at = np.flatnonzero(seen).astype(np.uint64)
        yield _pack(mix(at), buckets, history=at, seen=seen[seen > 0], shorter=shorter[seen > 0])

    return send


def _add_histories(table: pa.Table) -> pa.Table:
    sums = sum_by_key(*_unpack(table, "history", "seen", "shorter"))
    return pa.table({"bucket": table["bucket"][:1]} | {n: [_squeeze(c)] for n, c in zip(("history", "seen", "shorter"), sums)})


def _backoff(counts: np.ndarray, seen: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By what the counts after each history are divided, and the log10 weight of the words not seen after it."""
    whole = np.where(seen > counts - 1e-6, counts + 1.0, counts)
    return whole, np.log10((1 - seen / whole) / (1 - shorter))


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to DISCOUNTED, and 1 for larger ones.

    of_counts[r] tells how many keys occur r times. Where the estimate leaves
    the range that a discount can have, as with few data, half a count is taken.
    """
    out = np.ones(DISCOUNTED + 2)
    n = np.asarray(of_counts, float)
    last = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last) if n[r] and last < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def learn(training: DataFrame, work: Workspace) -> Model:
    """Learns from every text of training (column text; null counts as empty).

    Writes the counts of all words and pairs, packed by bucket and partitioned
    by length of the n-gram (model), for score() to read.
    """
    context, texts = training.sparkSession.sparkContext, training.select("text")
    total = texts.mapInArrow(_count_tokens, "n long").agg(F.sum("n")).first()[0] or 0
    buckets, least = total // KEYS_PER_BUCKET + 1, KEPT_SHARE * total

    counted = work.store(texts.mapInArrow(_send_words(buckets), _WORDS).groupBy("bucket").applyInArrow(_sum_words, _WORDS), "model/length=1")
    of_words, (words, word_counts) = _frequent(counted, least, "word", "counts")
    order = np.argsort(words)
    words, word_counts = words[order], word_counts[order]

    shared = context.broadcast(words)
    by_bucket = counted.groupBy("bucket")
    sent = lambda both_rare: texts.mapInArrow(_send_pairs(buckets, shared, both_rare), _PAIRS)
    finished = lambda pairs: pairs.groupBy("bucket").cogroup(by_bucket).applyInArrow(_finish_pairs(buckets), _PAIRS)
    pairs = work.store(finished(sent(False).union(finished(sent(True)))), "model/length=2")
    of_pairs, (history, word, pair_counts) = _frequent(pairs, least, "history", "word", "counts")

    tokens, factors = total, discounts(of_words)
    freed = sum((1 - factors[r]) * r * of_words[r] for r in range(1, DISCOUNTED + 1))
    if not freed:  # no rare word: one more token stands for the unknown
        freed, total = 1.0, total + 1
    nothing = np.zeros(0)
    model = Model(tokens, int(of_words.sum()), total, factors, freed / total, words, word_counts, discounts(of_pairs), nothing, nothing, nothing, nothing)

    summed = pairs.mapInArrow(_sum_histories(buckets, context.broadcast(model)), _HISTORIES).groupBy("bucket").applyInArrow(_add_histories, _HISTORIES)
    at, *sums = _unpack(summed.toArrow(), "history", "seen", "shorter")  # at most 1 / KEPT_SHARE histories
    seen, shorter = np.zeros((2, len(words)))
    seen[at.astype(np.int64)], shorter[at.astype(np.int64)] = sums
    whole, backoff = _backoff(word_counts, seen, shorter)

    keys = _pair_keys(history, word)
    order = np.argsort(keys)
    share, _ = model.shares(word, pair_counts, pair_counts)
    chances = np.log10(share / whole[history.astype(np.int64)])
    return model._replace(whole=whole, backoff=backoff, pairs=keys[order], pair_chances=chances[order])


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pydict({"n": [sum(len(tokens) for batch in batches for _, tokens, _ in _tokens(batch, 0))]})


def _values(model: Model, grams: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of a bucket's words and pairs, the words' counts (pairs: 0), and what each adds to a score.

    A word adds its chance, compared with the unknown word's, and its weight as
    a history. A pair adds what its chance has over the chance by backing off.
    """
    one, two = (grams.filter(pc.equal(grams["length"], n)) for n in (1, 2))
    known, of = _unpack(one, "word", "counts")
    history, word, of_word, counts = _unpack(two, "history", "word", "of_word", "counts")
    share, chance = model.shares(word, of_word, counts)
    rare = history >= RARE
    at = _place(known, history[rare])
    whole, backoff = _backoff(of, np.bincount(at, weights=share[rare], minlength=len(known)), np.bincount(at, weights=10.0 ** chance[rare], minlength=len(known)))
    own_whole, own_backoff = np.zeros((2, len(history)))
    own_whole[rare], own_backoff[rare] = whole[at], backoff[at]
    gain = np.log10(share / _of_frequent(model.whole, history, own_whole)) - _of_frequent(model.backoff, history, own_backoff) - chance
    keys = np.concatenate([known, _pair_keys(history, word)])
    order = np.argsort(keys)
    return keys[order], np.concatenate([of, np.zeros(len(gain), np.int64)])[order], np.concatenate([model.word_chance(of) - np.log10(model.unknown) + backoff, gain])[order]


def score(docs: DataFrame, model: Model, work: Workspace) -> DataFrame:
    """The log10 probability of every whole text under the model.

    docs needs doc_id and text; a null text counts as empty, which is the END
    token alone. Returns doc_id, n_tokens, n_known (tokens that occur in
    training), count_score (sum of log10(training count + 1)) and score, one
    row for each row of docs. work is the workspace that the model was learned
    in.
    """
    grams = docs.sparkSession.read.schema(f"{_PAIRS}, length int").parquet(f"{work.path}/model")
    buckets = model.tokens // KEYS_PER_BUCKET + 1
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def flush(first: int, ids: list, local: list[np.ndarray], asked: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        keys, home, rows = _joined(asked)
        order = np.argsort(keys)
        batch = _pack(home[order], buckets, keys=keys[order], rows=rows[order])
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays([batch["bucket"], pa.array([first] * n, pa.int64()), pa.nulls(n, pa.list_(pa.int64())), batch["keys"], batch["rows"], pa.nulls(n, pa.binary())], _names(_SENT))
        yield _row(first % buckets, first, ids, None, None, _squeeze(np.concatenate(local).ravel()))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        at_row = TaskContext.get().partitionId() << 36
        ids: list = []
        local: list[np.ndarray] = []
        asked: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for first, tokens, row in _tokens(batch, 1):
                n = int(row[-1]) + 1
                history, word = _with_history(model.words, tokens)
                keys, home = _pair_keys(history, word), _homes(history, word)
                pair, rare, none = _place(model.pairs, keys), word >= RARE, np.zeros(len(word), np.int64)
                count = _of_frequent(model.word_counts, word, none)
                chance = model.word_chance(count) + _of_frequent(model.backoff, history, np.zeros(len(word)))
                chance[pair >= 0] = model.pair_chances[pair[pair >= 0]]
                sums = [np.bincount(row, weights=w, minlength=n) for w in (np.ones(len(row)), ~rare, np.log10(count + 1), chance)]
                rows = row + len(ids)
                asked += [(word[rare], word[rare], rows[rare]), (keys[pair < 0], home[pair < 0], rows[pair < 0])]
                ids += batch.column(0).slice(first, n).to_pylist()
                local.append(np.stack(sums, axis=1))
                if _is_full(asked):
                    yield from flush(at_row, ids, local, asked)
                    at_row, ids, local, asked = at_row + len(ids), [], [], []
        if ids:
            yield from flush(at_row, ids, local, asked)

    def look_up(sent: pa.Table, grams: pa.Table) -> pa.Table:
        known, of, value = _values(shared.value, grams)
        out = [sent.filter(sent["ids"].is_valid())]
        for batch in sent.filter(sent["ids"].is_null()).to_batches(max_chunksize=1):
            keys, rows = _unpack(batch, "keys", "rows")
            at = _place(known, keys)
            at, rows = at[at >= 0], rows[at >= 0]
            own, rows = np.unique(rows, return_inverse=True)
            sums = [np.bincount(rows, weights=w, minlength=len(own)) for w in (of[at] > 0, np.log10(of[at] + 1), value[at])]
            out.append(pa.Table.from_batches([_row(0, batch["first"][0].as_py(), None, None, _squeeze(own), _squeeze(np.concatenate(sums)))]))
        return pa.concat_tables([t.cast(out[0].schema) for t in out])

    def add_up(parts: pa.Table) -> pa.Table:
        """The sums of the texts that one task sent together."""
        for part in parts.filter(parts["ids"].is_valid()).to_batches():
            ids, sums = part["ids"][0].as_py(), _unpack(part, "sums")[0].reshape(-1, 4)
        for part in parts.filter(parts["ids"].is_null()).to_batches(max_chunksize=1):
            rows, more = _unpack(part, "rows", "sums")
            sums[rows, 1:] += more.reshape(3, -1).T
        counted = {name: pa.array(sums[:, k].round().astype(np.int64)) for k, name in enumerate(("n_tokens", "n_known"))}
        return pa.table({"doc_id": pa.array(ids, pa.int64())} | counted | {"count_score": sums[:, 2], "score": sums[:, 3]})

    sent = docs.select("doc_id", "text").mapInArrow(send, _SENT)
    parts = sent.groupBy("bucket").cogroup(grams.groupBy("bucket")).applyInArrow(look_up, _SENT)
    return parts.groupBy("first").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, count_score double, score double")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _row(bucket: int, first: int, ids: list | None, keys: bytes | None, rows: bytes | None, sums: bytes | None) -> pa.RecordBatch:
    """One row of what goes between texts and buckets."""
    kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip((bucket, first, ids, keys, rows, sums), kinds)], _names(_SENT))
