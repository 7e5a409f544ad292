"""Links between documents whose word-shingle sets are alike, by exact Jaccard similarity.

Sets that are alike must share tokens among the first few of any common order
(the prefix). Tokens are ordered from rare to frequent. A rare token of the
prefix is indexed by itself; of frequent ones, the prefix is extended by one
token and pairs of tokens are indexed, so that a line found in thousands of
documents does not bring them all together. Every candidate pair is verified on
the whole sets.

Three steps keep the work near linear in the number of documents. Equal sets
count once. Documents that share too few tokens with any other document, judged
by a longer prefix in hash order, are set aside before tokens are counted. And
inside an index entry all documents are first compared with one central
document, then with a few neighbours in an order that changes from entry to
entry; only those that still lie in different components are paired. A pair is
formed only if parity bitmaps of its sets, which never overstate how many tokens
differ, allow it to be alike.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tracemill.llm.arrays import blocks, distinct_by_row, find_words, lists, mix, shingles, word_hashes
from tracemill.llm.buckets import pack, sum_by_key, unpack
from tracemill.llm.components import connected_components
from tracemill.llm.workspace import Workspace

#: A token in more sets than this is frequent.
FREQUENT = 50
ENTRIES_PER_BUCKET = 500_000
#: Entries that a task gathers before it sends them to their buckets.
ENTRIES_AT_ONCE = 250_000
#: Ids of at most so many sets are broadcast to the scan that reads their texts.
BROADCAST_SETS = 2_000_000
#: 64-bit words of a set's parity bitmap.
BITMAP_WORDS = 8
#: Following documents that each one is compared with in an index entry before all pairs are.
NEIGHBOURS = 2
#: Tokens of a set by which pairs met in an earlier index entry are told.
EARLY_TOKENS = 8


def least_overlap(size, percent: int):
    """Tokens that a set of this size must share with any set alike to it."""
    return (size * percent + 99) // 100


def _extra(size):
    return 1 + size // 12


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, distinct shingle hashes in ascending order, their rows, and set sizes, block by block."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = find_words(block)
            n = block.last - block.first
            values, rows = distinct_by_row(*shingles(word_hashes(block, words), words.row, n, width))
            yield batch.column(0).slice(block.first, n), values, rows, np.bincount(rows, minlength=n)


def _digest(values: np.ndarray, rows: np.ndarray, n_rows: int, salt: int) -> np.ndarray:
    """One number for each set; equal sets have equal numbers."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(salt)))])
    ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    return mix(total[ends] - total[np.concatenate([[0], ends[:-1]])]).view(np.int64)


def _summaries(width: int):
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, rows, sizes in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), *(pa.array(_digest(values, rows, len(sizes), salt)) for salt in (1, 2))], ["doc_id", "n", "set_id", "set_check"])

    return summarise


def _pack(bucket: int, tokens: np.ndarray, sets: np.ndarray, weights: np.ndarray) -> dict:
    return {"bucket": bucket, "tokens": tokens.tobytes(), "sets": sets.tobytes(), "weights": weights.astype("<u4").tobytes()}


def _token_runs(tokens: np.ndarray, sets: np.ndarray):
    """Order by token and set, run number of each entry, and which runs hold more than one set."""
    order = np.lexsort((sets, tokens))
    tokens, sets = tokens[order], sets[order]
    opens = np.concatenate([[True], tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, bool)
    run = np.cumsum(opens) - 1
    first = np.flatnonzero(opens)
    last = np.concatenate([first[1:], [len(tokens)]])[: len(first)] - 1
    return order, run, first, last, sets[first] != sets[last]


def _heads(width: int, percent: int, buckets: int):
    """Sends the first tokens of each set to the bucket of each token.

    Where a token occurs in several sets of one batch, its entries are counted
    at once and two of them go on without weight, as a sign for other batches;
    so a frequent token never fills a bucket.
    """

    def flush(tokens: np.ndarray, sets: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, run, first, last, shared = _token_runs(tokens, sets)
        tokens, sets = tokens[order], sets[order]
        counted = shared[run]
        ids, n = np.unique(sets[counted], return_counts=True)
        signs = np.concatenate([first[shared], last[shared]])
        tokens = np.concatenate([tokens[~counted], tokens[signs]])
        sets = np.concatenate([sets[~counted], sets[signs]])
        weights = np.concatenate([np.ones(len(tokens) - len(signs), np.uint32), np.zeros(len(signs), np.uint32)])
        bucket = (tokens >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
        out = [_pack(int(b), tokens[part], sets[part], weights[part]) for b, part in enumerate(np.split(order, ends[:-1])) if len(part)]
        out.append(_pack(int(ids[0] % buckets) if len(ids) else 0, np.zeros(0, np.uint64), ids, n))
        yield pa.RecordBatch.from_pylist(out, pa.schema([("bucket", pa.int32()), ("tokens", pa.binary()), ("sets", pa.binary()), ("weights", pa.binary())]))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for _, values, rows, sizes in _sets(batches, width):
            place = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[rows]
            n = sizes[rows]
            head = place < n - least_overlap(n, percent) + _extra(n)
            held.append((values[head], _digest(values, rows, len(sizes), 1)[rows[head]]))
            if sum(len(v) for v, _ in held) > ENTRIES_AT_ONCE:
                yield from flush(*map(np.concatenate, zip(*held)))
                held = []
        if held:
            yield from flush(*map(np.concatenate, zip(*held)))

    return send


def _count_shared(buckets: int):
    """For each set, how many entries of one bucket of tokens have a token that other sets have too, sent to buckets of sets."""

    def count(table: pa.Table) -> pa.Table:
        sets, total = _shared_of_bucket(table)
        return pa.Table.from_batches(pack(sets.view(np.uint64), buckets, counts=total))

    return count


def _sum_shared(table: pa.Table) -> pa.Table:
    sets, shared = sum_by_key(*unpack(table, keys="<u8", counts="<i8"))
    return pa.table({"set_id": sets.view(np.int64), "shared": shared})


def _shared_of_bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, counts, entries = [], [], []
    for row in table.to_pylist():
        tokens, sets, weights = (np.frombuffer(row[c], dtype=d) for c, d in (("tokens", np.uint64), ("sets", np.int64), ("weights", "<u4")))
        if len(tokens):
            entries.append((tokens, sets, weights))
        else:
            ids.append(sets)
            counts.append(weights)
    if entries:
        tokens, sets, weights = map(np.concatenate, zip(*entries))
        order, run, _, _, shared = _token_runs(tokens, sets)
        counted = order[shared[run]]
        ids.append(sets[counted])
        counts.append(weights[counted])
    sets, place = np.unique(np.concatenate(ids), return_inverse=True)
    total = np.bincount(place, weights=np.concatenate(counts), minlength=len(sets)).astype(np.int64)
    return sets[total > 0], total[total > 0]


def _parities(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """For each set, a bitmap that says of which bins it holds an odd number of tokens."""
    bins = 64 * BITMAP_WORDS
    odd = np.bincount(rows * bins + (values % np.uint64(bins)).astype(np.int64), minlength=n_rows * bins) % 2
    return pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(odd.astype(bool)).view(np.int64)), BITMAP_WORDS).cast(pa.list_(pa.int64()))


def _least_difference(a: str, b: str) -> Column:
    """Bins in which two bitmaps differ; at least as many tokens are in one set alone."""
    words = [F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(BITMAP_WORDS)]
    return sum(words[1:], words[0])


def _whole_sets(width: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, rows, sizes in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([ids, lists(values, rows, len(sizes)), _parities(values, rows, len(sizes))], ["id", "tokens", "bitmap"])

    return read


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose similarity reaches percent."""
    of = lambda side: sets.select(F.col("id").alias(side), F.col("tokens").alias(f"{side}_tokens"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.join(of("b"), "b").join(of("a"), "a").where(100 * common >= percent * (F.size("a_tokens") + F.size("b_tokens") - common)).select("a", "b")


def _near_neighbours(percent: int):
    """Pairs of rows that follow each other within a key and may be alike; rows come sorted by key."""

    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, key2, ids, n, component = (batch.column(c).to_numpy() for c in ("key", "key2", "id", "n", "component"))
            bitmaps = batch.column("bitmap").flatten().to_numpy().reshape(-1, BITMAP_WORDS)
            for k in range(1, NEIGHBOURS + 1):
                at = np.flatnonzero((key[k:] == key[:-k]) & (key2[k:] == key2[:-k]) & (component[k:] != component[:-k]))
                both = n[at] + n[at + k]
                differ = np.bitwise_count(bitmaps[at] ^ bitmaps[at + k]).sum(axis=1, dtype=np.int64)
                at = at[differ <= both - 2 * ((percent * both + 99 + percent) // (100 + percent))]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[at], ids[at + k])), pa.array(np.maximum(ids[at], ids[at + k]))], ["a", "b"])

    return pair


def _known(components: DataFrame) -> DataFrame:
    """One link for each id, which keeps its component together."""
    return components.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def link_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    docs needs doc_id and text. A-Z are lower-cased; words are runs other than
    space and \\t to \\r. A document's set holds its distinct runs of width
    words, or all its words if they are fewer. Two documents link when their
    sets' intersection is at least percent of the union; component_id is the
    smallest doc_id reachable by links, the document's own included. Null and
    empty texts have no set and link with nothing. Rows that share a doc_id are
    one document each, with that id.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "jaccard")
    docs = docs.select("doc_id", "text")
    every = work.store(docs.mapInArrow(_summaries(width), "doc_id long, n long, set_id long, set_check long"), "summaries")
    same = work.store(every.where("n > 0").groupBy("set_id", "set_check").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.count("*").alias("copies")), "distinct")

    entries = same.agg(F.sum((F.col("n") * (115 - percent) / 100 + 2) * F.col("copies"))).first()[0] or 0
    buckets = int(entries // ENTRIES_PER_BUCKET) + 1
    sent = docs.mapInArrow(_heads(width, percent, buckets), "bucket int, tokens binary, sets binary, weights binary")
    counted = sent.groupBy("bucket").applyInArrow(_count_shared(buckets), "bucket int, keys binary, counts binary")
    shared = counted.groupBy("bucket").applyInArrow(_sum_shared, "set_id long, shared long")
    least = F.floor((F.col("n") * percent + 99) / 100)
    likely = work.store(same.join(shared, "set_id").where(F.col("shared") >= F.col("copies") * (1 + F.floor(least / 12))).select("id", "n"), "likely")

    ids = likely.select(F.col("id").alias("doc_id"))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_SETS else ids
    sets = work.store(docs.join(ids, "doc_id", "left_semi").mapInArrow(_whole_sets(width), "id long, tokens array<long>, bitmap array<long>").dropDuplicates(["id"]), "sets")
    found = connected_components(_link_sets(sets, work, percent), work, "all")

    every = every.join(same.select("set_id", "set_check", "id"), ["set_id", "set_check"], "left")
    return every.join(found.withColumnRenamed("id", "at"), F.col("id") == F.col("at"), "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))


def _link_sets(sets: DataFrame, work: Workspace, percent: int) -> DataFrame:
    """Links (a, b) between distinct sets that connect every pair of alike sets."""
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    counted = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = tokens.join(counted, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("known"), F.avg("sets").alias("centrality"))
    n = F.col("n")
    ordered = ordered.join(sets.select("id", F.size("tokens").cast("long").alias("n")), "id").withColumn("least", F.floor((n * percent + 99) / 100)).where(F.size("known") >= F.col("least"))
    # Tokens of no other set come first in the order; what they leave of the prefix, and one more token, is indexed.
    alone = n - F.size("known")
    index = work.store(
        ordered.select("id", "n", "centrality", alone.alias("alone"), (n - F.col("least") + 1).alias("prefix"), F.posexplode(F.slice("known", 1, (n - F.col("least") + 2 - alone).cast("int"))).alias("place", "key")).select(
            "id", "n", "centrality", "prefix", (F.col("alone") + F.col("place") + 1).alias("place"), "key.token", (F.col("key.sets") > FREQUENT).alias("frequent")
        ),
        "index",
    )
    first = index.where(F.col("place") <= F.col("prefix"))
    centre = first.groupBy("token").agg(F.max(F.struct("centrality", "id", "n")).alias("centre"))
    rays = first.join(centre, "token").where((F.col("id") != F.col("centre.id")) & _sizes_fit(n, F.col("centre.n"), percent)).select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct()
    links = work.store(_alike(rays, sets, percent), "rays")
    near = connected_components(links, work, "near")
    placed = index.join(near, "id", "left").withColumn("component", F.coalesce("component", "id"))

    # Entries whose documents lie in one component have nothing left to find.
    apart = lambda keyed, keys: keyed.join(keyed.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select(*keys), keys)
    one = apart(placed.where(F.col("place") <= F.col("prefix")), ["token"])
    rare = one.where(~F.col("frequent")).select(F.col("token").alias("key"), F.lit(0).cast("long").alias("key2"), "id", "n", "place", "component", F.array().cast("array<long>").alias("before"))
    often = one.where("frequent").select("id").distinct()
    common = placed.where("frequent").join(often, "id").groupBy("id", "n", "component").agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("of"))
    other = F.posexplode("of").alias("i", "t")
    pairs = common.select("id", "n", "component", "of", F.slice("of", 1, EARLY_TOKENS).alias("early"), other).select("id", "n", "component", "early", "t", F.explode(F.slice("of", F.col("i") + 2, F.size("of"))).alias("u"))
    # Two sets that share one of these tokens too have met under an earlier pair of tokens.
    earlier = F.filter("early", lambda v: (v["place"] < F.col("u.place")) & (v["token"] != F.col("t.token")))
    before = F.transform(earlier, lambda v: v["token"])
    pairs = pairs.select(F.col("t.token").alias("key"), F.col("u.token").alias("key2"), "id", "n", F.least("t.place", "u.place").alias("place"), "component", before.alias("before"))
    keyed = work.store(apart(rare.unionByName(pairs), ["key", "key2"]).join(sets.select("id", "bitmap"), "id"), "keyed")

    # Range partitions may cut an entry: what neighbours miss there, the join of all pairs below finds.
    mixed = keyed.repartitionByRange("key", "key2", F.xxhash64("key", "key2", "id")).sortWithinPartitions("key", "key2", F.xxhash64("key", "key2", "id"))
    beside = mixed.mapInArrow(_near_neighbours(percent), "a long, b long").distinct()
    links = work.store(_known(near).unionByName(_alike(beside, sets, percent)), "beside")
    joined = connected_components(links, work, "joined")
    keyed = keyed.drop("component").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    keyed = work.store(apart(keyed, ["key", "key2"]), "apart")

    left, right = keyed.alias("l"), keyed.alias("r")
    # Of two sets alike, all tokens before the first common one count against the few that may differ.
    overlap = F.floor((percent * (F.col("l.n") + F.col("r.n")) + 99 + percent) / (100 + percent))
    fits = (F.col("l.id") < F.col("r.id")) & (F.col("l.component") != F.col("r.component")) & _sizes_fit(F.col("l.n"), F.col("r.n"), percent)
    may_differ = F.col("l.n") + F.col("r.n") - 2 * overlap
    within = (F.col("l.place") + F.col("r.place") - 2 <= may_differ) & (_least_difference("l.bitmap", "r.bitmap") <= may_differ)
    same_key = (F.col("l.key") == F.col("r.key")) & (F.col("l.key2") == F.col("r.key2"))
    crossing = left.join(right, same_key & fits & within & ~F.arrays_overlap("l.before", "r.before")).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()
    return _known(joined).unionByName(_alike(crossing, sets, percent))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of linked ones (that of the smallest doc_id), with all columns of docs.

    Documents without words have no set and all stay, as do rows whose doc_id
    is null; of rows with equal doc_id and equal sets all stay or go together.
    """
    linked = link_documents(docs, width, percent)
    gone = linked.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
