import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracemill.llm import katz
from tracemill.llm.decontamination import find_leaks, remove_leaks
from tracemill.llm.importance import resample
from tracemill.llm.mixing import mix_documents, plan_mix, share_targets, split_quotas
from tracemill.llm.neighbours import with_following_text
from tracemill.llm.personal_data import personal_data, train
from tracemill.llm.term_fingerprints import fingerprint, fingerprint_texts, learn_band, likeness
from tracemill.llm.toxicity import learn_lexicon, toxicity
from tracemill.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, source string, size long, score string"


def words(draw, n):
    return " ".join(draw.choice("abcdefgh") + draw.choice("aeiou") + draw.choice("klmnprst") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    rows = [(k, words(draw, draw.randint(1, 80)), draw.choice(["a", "b", None]), 0, "x") for k in range(300)]
    return spark.createDataFrame(rows + [(300, None, "b", 0, "x"), (301, "", None, 0, "x"), (302, words(draw, 30_000), "a", 0, "x")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_targets_share_what_sources_cannot_take():
    assert share_targets([100, 100, 10], [1, 1, 8]).tolist() == [90, 90, 30]
    assert share_targets([], []).tolist() == []


def test_quotas_are_dealt_out_exactly():
    dealt = split_quotas(np.array([50, 7, 0]), 6, np.random.default_rng(0))
    assert dealt.sum(axis=0).tolist() == [50, 7, 0]
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 2


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs, empty):
    small = docs.where("doc_id <> 302")
    taken = [(r.doc.doc_id, tuple(r.shards)) for r in plan_mix(small).collect()]
    assert sorted(taken) == sorted((r.doc.doc_id, tuple(r.shards)) for r in plan_mix(small).collect())
    for r in plan_mix(small).groupBy("doc.source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.size("shards")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 80
    mixed = mix_documents(small)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: len(s) for i, s in taken if s})
    assert mix_documents(empty).count() == 0


def test_leaks_are_found_in_any_case_and_clean_texts_stay(spark, empty):
    draw = random.Random(5)
    items = [(k, words(draw, n)) for k, n in enumerate((3, 12, 40, 60))] + [(9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{words(draw, 50)} {(text or '').upper()}! {words(draw, 5)}", "a", 0, "x") for k, text in items]
    rows += [(20, words(draw, 300), "a", 0, "x"), (21, None, "a", 0, "x"), (22, items[3][1][:100], "a", 0, "x")]
    found = spark.createDataFrame(rows, SCHEMA)
    assert {(r.doc_id, r.item_id) for r in find_leaks(found, benchmark).collect()} == {(k, k) for k in range(4)}
    assert {r.doc_id for r in remove_leaks(found, benchmark).collect()} == {9, 10, 20, 21, 22}
    assert remove_leaks(found, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(empty, benchmark).count() == 0


def test_a_document_that_is_most_of_an_item_is_a_leak(spark):
    item = words(random.Random(6), 50)
    rows = [(0, item.rsplit(" ", 1)[0]), (1, item.split(" ", 1)[1]), (2, " ".join(item.split()[:20])), (3, item)]
    leaks = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, words(random.Random(8), 90))], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, round(r.similarity, 2), r.n_words) for r in leaks.collect()) == [(0, 7, 0.98, 49), (1, 7, 0.98, 49), (3, 7, 1.0, 50)]


def test_lexicon_finds_disguised_terms(spark, empty):
    """The insult and all texts are made up for the test."""
    draw = random.Random(7)
    rows = [(k, f"{words(draw, 20)} {'grobnik' if k % 4 == 0 else ''} {words(draw, 5)}", k % 4 == 0) for k in range(400)]
    texts = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(texts, labels)
    assert list(lexicon.terms) == ["grobnik"]
    tried = ["you GR0BNIK!", "gröbnik", "a grоbnik", "grobniks", "", None, words(draw, 3000) + " grobnik"]
    scores = [r.s for r in spark.createDataFrame([(t,) for t in tried], "text string").select(toxicity(F.col("text"), lexicon).alias("s")).collect()]
    assert [s >= 0.7 for s in scores] == [True, True, True, False, False, False, True]
    assert learn_lexicon(empty, labels).terms == {}


def test_copies_neither_add_nor_remove_terms(spark):
    """The insults and all texts are made up for the test."""
    draw = random.Random(7)
    rows = [(f"{words(draw, 20)} {'grobnik' if k % 4 == 0 else ''} {words(draw, 5)}", int(k % 4 == 0)) for k in range(400)]
    rows += [(f"{words(draw, 20)} grobnik plomf {words(draw, 5)}", 1)] * 300
    texts = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, bad) for k, (_, bad) in enumerate(rows)], "doc_id long, toxic int")
    assert list(learn_lexicon(texts, labels).terms) == ["grobnik"]


@pytest.mark.parametrize("rows, near_copies", [(800, 0), (16_000, 0), (800, 300)])
def test_frequent_terms_stay_as_labels_grow(spark, rows, near_copies):
    # All texts are made up, and so is the insult.
    draw = random.Random(4)
    texts = [(f"{words(draw, 12)} {'snorkwit ' * (k % 8 == 0)}{words(draw, 12)}", int(k % 8 == 0)) for k in range(rows)]
    base = f"{words(draw, 60)} snorkwit onlyhere {words(draw, 60)}".split()
    for _ in range(near_copies):
        copy = list(base)
        copy[draw.randrange(50)] = words(draw, 1)
        texts.append((" ".join(copy), 1))
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    assert set(learn_lexicon(docs, labels).terms) == {"snorkwit"}


def test_model_adds_up_to_one(spark, docs, empty):
    work = Workspace(spark, "test")
    model = katz.learn(docs, work)
    all_words = Counter(w for r in docs.collect() for w in [*(r.text or "").split(), None])
    assert (model.tokens, model.distinct) == (sum(all_words.values()), len(all_words))
    single = 10 ** model.word_chance(model.word_counts)
    assert single.sum() + model.unknown == pytest.approx(1)
    history, word = model.pairs >> np.uint64(32), (model.pairs & np.uint64(0xFFFFFFFF)).astype(int)
    for h in range(0, len(model.words), 9):
        own = history == h
        assert (10 ** model.pair_chances[own]).sum() + 10 ** model.backoff[h] * (1 - single[word[own]].sum()) == pytest.approx(1)
    scores = {r.doc_id: r for r in katz.score(docs, model, work).collect()}
    assert len(scores) == docs.count() and all(r.score < 0 for r in scores.values())
    assert scores[300].n_tokens == scores[301].n_tokens == 1
    assert katz.score(empty, model, work).count() == 0
    nothing = Workspace(spark, "test")
    assert katz.score(docs, katz.learn(empty, nothing), nothing).count() == docs.count()


@pytest.mark.parametrize("share", [katz.KEPT_SHARE, 0.004, 2.0])
def test_every_pair_counts_however_rare(spark, docs, monkeypatch, share):
    """Scores equal the formula over all counts, whichever words and pairs are frequent enough to go to every task."""
    monkeypatch.setattr(katz, "KEPT_SHARE", share)
    monkeypatch.setattr(katz, "KEYS_PER_BUCKET", 5_000)
    work, texts = Workspace(spark, "test"), {r.doc_id: [*(r.text or "").split(), None] for r in docs.collect()}
    training = {i: t for i, t in texts.items() if i % 3}
    single = Counter(w for t in training.values() for w in t)
    pairs = Counter(p for t in training.values() for p in zip([None, *t], t))
    factors, pair_factors = (katz.discounts(np.bincount([min(n, 7) for n in c.values()], minlength=8)) for c in (single, pairs))
    total = sum(single.values())
    unknown = sum((1 - factors[min(n, 6)]) * n for n in single.values()) / total or 1 / (total + 1)
    total += all(n > 5 for n in single.values())
    chance = {w: n * factors[min(n, 6)] / total for w, n in single.items()}
    seen, shorter = Counter(), Counter()
    for (h, w), n in pairs.items():
        seen[h] += n * pair_factors[min(n, 6)]
        shorter[h] += chance[w]
    whole = {h: n + (seen[h] > n - 1e-6) for h, n in single.items()}

    def expected(h, w):
        if n := pairs[h, w]:
            return n * pair_factors[min(n, 6)] / whole[h]
        return chance.get(w, unknown) * ((1 - seen[h] / whole[h]) / (1 - shorter[h]) if h in whole else 1)

    scores = {r.doc_id: r for r in katz.score(docs, katz.learn(docs.where("doc_id % 3 <> 0"), work), work).collect()}
    assert {i: r.score for i, r in scores.items()} == pytest.approx({i: sum(np.log10(expected(h, w)) for h, w in zip([None, *t], t)) for i, t in texts.items()})
    assert {i: (r.n_tokens, r.n_known) for i, r in scores.items()} == {i: (len(t), sum(w in single for w in t)) for i, t in texts.items()}


def test_fingerprints_tell_edits_from_other_texts(docs, empty):
    band = learn_band(docs, 0.001, 0.9)
    texts = [r.text or "" for r in docs.where("length(text) > 100").orderBy("doc_id").limit(60).collect()]
    edited = [t[: len(t) * 4 // 5] for t in texts]
    own, new = fingerprint_texts(pa.array(texts), band), fingerprint_texts(pa.array(edited), band)
    near, far = [likeness(a, b) for a, b in zip(own, new)], [likeness(a, b) for a, b in zip(own, own[1:])]
    assert sum(near) / len(near) > 0.3 > 0.15 > sum(far) / len(far)
    assert docs.select(fingerprint(F.col("text"), band).alias("f")).where("f is null").count() == 0
    assert len(learn_band(empty)) == 0


def test_following_text_is_the_next_lower_id(docs):
    ordered = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    want = {i: (t, after[1]) for (i, t), after in zip(ordered, ordered[1:] + ordered[:1])}
    assert {r.doc_id: (r.text, r.following) for r in with_following_text(docs).collect()} == want


def test_personal_data(spark, docs, empty):
    """All addresses and numbers are made up for the test."""
    rows = [(k, f"mail joe.{k}@mail.example.com or +1 (555) 010-{1000 + k} from 10.0.0.{k % 256} now", "a", 0, "x") for k in range(60)]
    model = train(spark.createDataFrame(rows, SCHEMA))
    tried = ["x ann@example.org, 4111 1111 1111 1111", "1.2.3.4", "1.2.3.400", "", None, "no 42", "joe.5(at)mail.example.com"]
    found = [r.f for r in spark.createDataFrame([(t,) for t in tried], "text string").select(personal_data(F.col("text"), model).alias("f")).collect()]
    assert [[(s.kind, s.start, s.end) for s in f if s.by_pattern] for f in found] == [[("email", 2, 17), ("card", 19, 38)], [("ip", 0, 7)], [], [], [], [], []]
    assert [(s.kind, s.by_pattern) for s in found[-1]] == [("email", False)]
    assert docs.select(personal_data(F.col("text"), train(empty))).count() == docs.count()


def test_addresses_with_a_sign_for_the_at(spark):
    """All names and addresses are made up for the test."""
    draw = random.Random(11)
    rows = [(k, f"mail {words(draw, 1)}.{words(draw, 1)}@{words(draw, 1)}.example.com or call 555 {k} now", "a", 0, "x") for k in range(80)]
    model = train(spark.createDataFrame(rows, SCHEMA))
    tried = ["write to ann.lee(at)mail.example.com today", "write to ann.lee[at]mail.example.com today", "write to ann.lee (AT) mail.example.com today", "write to ann.lee(at) mail.example.com today", "they write at home (as ever)"]
    found = [r.f for r in spark.createDataFrame([(t,) for t in tried], "text string").select(personal_data(F.col("text"), model).alias("f")).collect()]
    assert [[(s.kind, t[s.start : s.end], s.by_pattern) for s in f] for t, f in zip(tried, found)] == [[("email", t[9:-6], False)] for t in tried[:4]] + [[]]


def test_sample_is_exact_and_leans_to_the_target(spark, docs, empty):
    draw = random.Random(9)
    rows = [(k, ("good " if k % 2 else "poor ") * 10 + words(draw, 30), "a", 0, "x") for k in range(400)]
    some = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([(k,) for k in range(1, 200, 2)], "doc_id long")
    kept = [r.doc_id for r in resample(some, target).collect()]
    assert len(kept) == len(set(kept)) == 200 and sum(k % 2 for k in kept) > 180
    assert resample(docs, target.limit(0)).count() == docs.count() // 2
    assert resample(empty, target).count() == 0
