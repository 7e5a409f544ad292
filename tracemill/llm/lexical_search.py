"""Ranked search: the documents that best match each of a set of items, by their shared words.

Terms are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased. A term's *impact* on a document grows with its frequency there and
its rarity, and falls with the document's length; a document's score is the sum
of the impacts of the item's terms. All scores are whole numbers, so results
are the same however the work is cut.

Documents are first reduced to their frequencies of the items' terms, which are
stored. Each task then holds, for some documents at a time, one list for each
term, ordered by falling impact, and finds an item's best documents by the Best
Position Algorithm: it reads the lists from the top, looks every new document up
in all lists at once, and marks the places where it stands. A document not yet
met can stand no higher than the first unmarked place of each list; once the sum
of those impacts lies below the k-th best score, no further document counts.
A document that ties with the k-th best can still have a lower doc_id, so an
equal sum does not end the search. Scores found earlier by the same task count,
so later documents are mostly passed over.

Terms are told apart by 64-bit hashes. Null and empty texts hold no term, and
items without terms, or without any match, get no row. Rows with equal doc_id
are documents of their own; rows with equal item_id are one item with the words
of all. Other columns are ignored.
"""

from __future__ import annotations

import math
from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tracemill.llm.arrays import SIGNS_AND_SPACES, blocks, find_words, lists, word_hashes
from tracemill.llm.workspace import Workspace

#: Items searched for in one pass over the documents; the driver and each task hold one pass's items.
ITEMS_PER_PASS = 1_000
#: Documents times terms that a task indexes at a time (four bytes each).
CELLS = 16_000_000
#: Places read from the top of each list at first; every further step reads twice as many.
FIRST_STEP = 32
#: Groups by which the best documents of all tasks are ranked before the last ranking of an item.
MERGE_GROUPS = 256
_NO_ID = -(2**63)


class Items(NamedTuple):
    """Items of one pass: their ids, the numbers of each one's terms, and the hash of each numbered term."""

    ids: list
    terms: list[np.ndarray]
    known: np.ndarray


class ImpactLists:
    """For each term, the documents that hold it, by falling impact."""

    def __init__(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, n_rows: int, n_terms: int):
        order = np.lexsort((-impact, term))
        self.row, self.impact, term = row[order], np.append(impact[order], 0), term[order]
        self.size = np.bincount(term, minlength=n_terms)
        self.start = np.cumsum(self.size) - self.size
        self.place = np.full((n_rows, n_terms), -1, np.int32)
        self.place[self.row, term] = np.arange(len(term)) - self.start[term]

    def search(self, terms: np.ndarray, doc_ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, doc_ids) among those given and the documents of these lists."""
        terms = terms[self.size[terms] > 0]
        if not len(terms):
            return best
        start, size = self.start[terms], self.size[terms]
        marked, met = np.zeros((len(terms), size.max() + 1), bool), np.zeros(len(doc_ids), bool)
        read, step = 0, FIRST_STEP
        while True:
            open_place = marked.argmin(axis=1)
            most = np.where(open_place < size, self.impact[start + open_place], 0).sum()
            if most == 0 or len(best[0]) == k and most < best[0][-1]:
                return best
            at = np.arange(read, read + step)
            rows = self.row[(start[:, None] + at)[at < size[:, None]]]
            rows = np.unique(rows[~met[rows]])
            met[rows] = True
            read, step = read + step, step * 2
            places = self.place[rows[:, None], terms]
            held = places >= 0
            scores = np.where(held, self.impact[start + places], 0).sum(axis=1)
            marked[np.nonzero(held)[1], places[held]] = True
            best = _best(np.append(best[0], scores), np.append(best[1], doc_ids[rows]), k)


def _best(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    found = scores > 0
    scores, doc_ids = scores[found], doc_ids[found]
    order = np.lexsort((doc_ids, -scores))[:k]
    return scores[order], doc_ids[order]


def _number_terms(rows: list) -> Items:
    texts = pa.array([r.text for r in rows], pa.string())
    own = []
    for block in blocks(texts):
        words = find_words(block, SIGNS_AND_SPACES)
        hashes = word_hashes(block, words)
        own += [np.unique(hashes[words.row == k]) for k in range(block.last - block.first)]
    known = np.unique(np.concatenate(own))
    return Items([r.item_id for r in rows], [np.searchsorted(known, o) for o in own], known)


def _passes(items: DataFrame) -> Iterator[Items]:
    whole = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    rows = []
    for row in whole.orderBy("item_id").toLocalIterator():
        rows.append(row)
        if len(rows) == ITEMS_PER_PASS:
            yield _number_terms(rows)
            rows = []
    if rows:
        yield _number_terms(rows)


def term_frequencies(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """doc_id, number of terms, and the known terms (by number) with their frequencies, of each document that has terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n_rows, words = block.last - block.first, find_words(block, SIGNS_AND_SPACES)
                hashes = word_hashes(block, words)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                cell, frequency = np.unique(words.row[hit] * len(known) + at[hit], return_counts=True)
                row, term = np.divmod(cell, len(known))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(block.first, n_rows), "n_terms": np.bincount(words.row, minlength=n_rows).astype(np.int64),
                    "terms": lists(term.astype(np.int32), row, n_rows), "frequencies": lists(frequency.astype(np.int32), row, n_rows),
                })

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, frequencies array<int>").where("n_terms > 0")


def _search(frequencies: DataFrame, items: Items, k: int, id_type: DataType) -> DataFrame:
    """The k best documents of each task for each item."""
    n_docs, length = frequencies.agg(F.count("*"), F.sum("n_terms")).first()
    weight = np.zeros(len(items.known), np.int64)
    for term, held_by in frequencies.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1)))
    arrow_type = to_arrow_type(id_type)

    def best_of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, CELLS // len(weight))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.ids)
        for batch in batches:
            for first in range(0, len(batch), at_once):
                part = batch.slice(first, at_once)
                doc_ids, n_terms = (part.column(c).to_numpy() for c in ("doc_id", "n_terms"))
                row = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                term, tf = part.column("terms").flatten().to_numpy(), part.column("frequencies").flatten().to_numpy().astype(np.int64)
                relative_length = 50 + 50 * n_terms * n_docs // length
                impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * relative_length[row]))
                index = ImpactLists(row, term, impact, len(part), len(weight))
                best = [index.search(terms, doc_ids, b, k) for terms, b in zip(items.terms, best)]
        counts = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_pydict({
            "item_id": pa.array(items.ids, arrow_type).take(pa.array(np.repeat(np.arange(len(best)), counts))),
            "doc_id": np.concatenate([ids for _, ids in best]), "score": np.concatenate([scores for scores, _ in best]),
        })

    return frequencies.mapInArrow(best_of_task, f"item_id {id_type.simpleString()}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's k best documents.

    Equal scores are ranked by ascending doc_id, null first. Scores are above 0.
    """
    spark, id_type = docs.sparkSession, items.schema["item_id"].dataType
    work, found = Workspace(spark, "search"), spark.createDataFrame([], f"item_id {id_type.simpleString()}, doc_id long, score long")
    for number, some in enumerate(_passes(items)):
        if len(some.known):
            found = found.unionByName(_search(work.store(term_frequencies(docs, some.known), str(number)), some, k, id_type))
    order = [F.desc("score"), F.asc("doc_id")]
    near = Window.partitionBy("item_id", F.pmod(F.hash("doc_id"), F.lit(MERGE_GROUPS))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
