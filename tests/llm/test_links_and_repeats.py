import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tracemill.llm.components import connected_components
from tracemill.llm.jaccard import _heads, _summaries, _whole_sets, drop_near_duplicates, link_documents
from tracemill.llm.repeats import remove_repeats
from tracemill.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, n long, id string"


def made_up_texts(seed=1):
    """Copies, near copies with a few words changed, shared lines, and odd rows; all made up for the test."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    line = " ".join(draw.choices(words, k=60))
    texts = [None, "", " \n", "one", "ONE", "two words", "it " * 500, "it " * 700]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(20, 150))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy) + draw.choice(["", "\n" + line]))
    return [(k, t, 0, "x") for k, t in enumerate(texts)]


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_links_equal_brute_force(spark, width, percent):
    rows = made_up_texts()
    sets = {r[0]: shingle_set(r[1], width) for r in rows}
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[k]] == component[k] for k in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), width, percent).collect()}
    assert got == {k: (len(s), component[k]) for k, s in sets.items()}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", 0, "x"), (1, "a b c d e f", 1, "y"), (3, None, 0, "x"), (4, "", 0, "x")], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    found = connected_components(links, Workspace(spark, "test"), "chain")
    assert {r.id: r.component for r in found.collect()} == {k: 0 for k in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("length", [20, 200])
def test_repeats_equal_brute_force(spark, length):
    rows = made_up_texts(2) + [(1000, "é" * 150, 0, "x"), (1001, "ab" * 300, 0, "x")]
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[k : k + length] for t in data.values() for k in range(len(t) - length + 1))
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.repeated or [])) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), length).collect()}
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        assert got[doc_id] == (len(text), bytes(b for b, g in zip(text, gone) if not g), runs)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert link_documents(empty).count() == 0
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize("scan, most_mb", [(_heads(5, 80, 4), 60), (_summaries(5), 20), (_whole_sets(5), 20)])
def test_scanning_takes_little_memory_beside_the_batch(scan, most_mb):
    texts = [" ".join(f"w{row}x{k}" for k in range(300)) for row in range(8000)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        for _ in scan(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < most_mb * 1_000_000
    finally:
        tracemalloc.stop()
