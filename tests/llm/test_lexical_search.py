"""Ranked search against scores counted one document at a time; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from tracemill.llm import lexical_search
from tracemill.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, score string"


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, k):
    counts = [(row[0], Counter(terms_of(row[1]))) for row in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held_by = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id in dict.fromkeys(i for i, _ in items):
        wanted, scored = {t for i, text in items if i == item_id for t in terms_of(text)}, []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held_by[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score:
                scored.append((-score, doc_id is not None, doc_id or 0))
        rows += [(item_id, rank, doc_id if known else None, -score) for rank, (score, known, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["É", "é", "Zoo", "zoo", "naïve"]
    weights = [1 / (k + 1) for k in range(len(words))]
    text = lambda n: "".join(w + draw.choice([" ", ", ", "\n", "-"]) for w in draw.choices(words, weights, k=n))
    docs = [(k, text(draw.choice([1, 5, 40, 200])), "x", "y") for k in range(400)]
    docs += [(400 + k, docs[k % 3][1], None, None) for k in range(70)]  # many ties
    docs += [(500, None, "", ""), (501, "", "", ""), (502, " .,\n", "", ""), (None, text(30), "", ""), (7, text(30), "", ""), (503, text(60_000), "", "")]
    items = [(k, text(12)) for k in range(12)] + [(1, text(3)), (20, None), (21, "?!"), (22, "unheard words"), (None, text(4)), (23, docs[0][1])]
    return docs, items


@pytest.mark.parametrize("k, cells, items_per_pass", [(50, 16_000_000, 1000), (3, 2_000, 5)])
def test_equals_scores_counted_by_hand(spark, corpus, monkeypatch, k, cells, items_per_pass):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", items_per_pass)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    docs, items = corpus
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id int, text string"), k)
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(docs, items, k)


def test_empty_tables(spark, corpus):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(corpus, (DOCS, "item_id int, text string")))
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items.where("item_id in (20, 21)")).count() == 0
