"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts, and digits or
signs that stand for letters. An Aho-Corasick automaton then
finds every lexicon term and every exception phrase (a longer phrase in which a
term is harmless) in one pass. The weights found are divided by the length of
the text, damped so that one term still counts in a long text, and turned into
a probability by a curve fitted on labelled rows.
"""

from __future__ import annotations

import math
import re
import unicodedata
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType

from tracemill.llm.jaccard import link_documents
from tracemill.llm.workspace import Workspace

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "a": "аαɑ", "b": "вЬβ", "c": "сϲ", "d": "ԁ", "e": "еєε", "g": "ɡ", "h": "һн", "i": "іιıɩ", "j": "ј", "k": "кκ", "l": "ӏⅼ", "m": "мⅿ",
    "n": "пη", "o": "оοσ", "p": "рρ", "q": "ԛ", "r": "гⲅ", "s": "ѕꜱ", "t": "тτ", "u": "υս", "v": "νѵ", "w": "ԝω", "x": "хχ", "y": "уγ", "z": "ᴢ",
}
#: Digits that stand for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
#: Signs that do so where a letter follows; elsewhere they are punctuation.
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}
#: Letters of the shortest term.
SHORTEST_TERM = 3
#: At most so many labelled rows are read for learning, picked by the hash of their id.
LABELLED_ROWS = 40_000
TERM_SUPPORT, TERM_SHARE, TERM_LOG_ODDS, LENGTH_WORDS = 4, 0.002, 2.5, 200.0
#: Different following words that are enough for a term, however many rows have it.
TERM_NEIGHBOURS = 20

_SIGN = re.compile(r"[@$!|](?=\w)")


def _fold_table() -> dict[int, str]:
    """One folded letter for each common character; all that is no letter becomes a space."""
    table = {}
    for code in [*range(0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        letter = unicodedata.normalize("NFKC", chr(code)).lower()[:1]
        table[code] = letter if letter.isalpha() else DIGITS.get(letter, " ")
    for latin, others in LOOKALIKES.items():
        for letter in others:
            table[ord(letter)] = latin
            if len(letter.upper()) == 1:
                table[ord(letter.upper())] = latin
    return table | dict.fromkeys((0xAD, *range(0x200B, 0x2010), *range(0x300, 0x370), 0xFEFF), "")


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        self[code] = chr(code).lower()[:1] if chr(code).isalpha() else " "
        return self[code]


_folding = _Folding(_fold_table())
_accents = {c: unicodedata.normalize("NFKD", chr(c))[0] for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]}


def fold(text: str) -> str:
    """The words of a text in folded letters, with single spaces around them. Accents stay."""
    text = _SIGN.sub(lambda m: SIGNS[m[0]], text)
    return f" {' '.join(text.translate(_folding).split())} "


class Lexicon(NamedTuple):
    """Weighted terms, exception phrases, and the probability at each level of weight by length."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    levels: tuple[float, ...]
    chances: tuple[float, ...]


class Matcher:
    """Finds a lexicon's terms in folded texts.

    Terms without accents are also found in words that carry some, as these
    serve to disguise a term; accented terms need their accents.
    """

    def __init__(self, lexicon: Lexicon):
        self.all = self._automaton(lexicon, lexicon.terms)
        plain = {t: w for t, w in lexicon.terms.items() if t.isascii()}
        self.plain = self._automaton(lexicon, plain) if plain else None

    @staticmethod
    def _automaton(lexicon: Lexicon, terms: dict[str, float]) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase, weight in [*terms.items(), *((e, 0.0) for e in lexicon.exceptions)]:
            found.add_word(f" {phrase} ", (len(phrase) + 2, weight))
        found.make_automaton()
        return found

    def weight(self, folded: str) -> float:
        """Summed weight of the terms found, without those inside an exception phrase."""
        most = self._sum(self.all, folded)
        if self.plain and not folded.isascii():
            most = max(most, self._sum(self.plain, folded.translate(_accents)))
        return most

    @staticmethod
    def _sum(automaton: ahocorasick.Automaton, folded: str) -> float:
        hits = [(end - length + 1, end, weight) for end, (length, weight) in automaton.iter(folded)]
        excused = [(start, end) for start, end, weight in hits if not weight]
        return sum(weight for start, end, weight in hits if weight and not any(a <= start and end <= b for a, b in excused))


def level(weight: float, words: int) -> float:
    """Weight for each LENGTH_WORDS words, damped: a long text dilutes a term, but never to nothing."""
    return weight / math.sqrt(1 + words / LENGTH_WORDS)


@F.arrow_udf(ArrayType(StringType()))
def folded_phrases(texts: pa.Array) -> pa.Array:
    """The distinct folded words of each text, and its distinct pairs of neighbouring words."""
    out = []
    for text in texts:
        words = fold(text.as_py() or "").split()
        out.append(list({*(w for w in words if len(w) >= SHORTEST_TERM), *(f"{a} {b}" for a, b in zip(words, words[1:]))}))
    return pa.array(out, pa.list_(pa.string()))


def _without_near_copies(rows: DataFrame) -> DataFrame:
    """One text and label for each group of labelled near copies that agree in their label."""
    work = Workspace(rows.sparkSession, "labelled")
    copies = rows.groupBy(F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id"), F.first("text").alias("text"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    texts = work.store(copies.select("doc_id", "text", "toxic"), "texts")
    groups = link_documents(texts, width=5, percent=80).groupBy("doc_id").agg(F.min("component_id").alias("group"))
    return texts.join(groups, "doc_id").groupBy("group", "toxic").agg(F.min_by("text", F.struct("doc_id", "text")).alias("text")).select("text", "toxic")


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learns terms, exception phrases and the curve from docs (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Reads at most about LABELLED_ROWS labelled rows, picked by the hash of
    doc_id. A term is a word of at least TERM_SUPPORT toxic rows, and TERM_SHARE
    of them, whose log odds to occur in a toxic rather than a clean row reach TERM_LOG_ODDS even if one
    more clean row had it. Copies of a text count as one row, toxic if at least
    half of their labels say so; near copies with the same label count as one row too. A term must
    also be followed by different words in half of its rows, or by
    TERM_NEIGHBOURS of them, which tells it from words that only recur in texts
    made from one another. An exception is a pair of words with a term in it that is common
    in clean rows and rare in toxic ones. Without labels of both kinds the
    lexicon is empty and every text gets the share of toxic rows.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = LABELLED_ROWS / max(labels.count(), LABELLED_ROWS)
    picked = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * share)))
    labelled = _without_near_copies(docs.select("doc_id", "text").join(picked, "doc_id")).persist()
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    base = (toxic + 0.5) / (toxic + clean + 1)
    if not toxic or not clean:
        labelled.unpersist()
        return Lexicon({}, (), (0.0,), (base,))

    phrase, bad, good = F.col("phrase"), F.col("bad"), F.col("good")
    odds = lambda more: F.log((bad + 0.5) / (toxic + 1)) - F.log((good + more + 0.5) / (clean + 1))
    seen = labelled.select("toxic", F.explode(folded_phrases("text")).alias("phrase")).groupBy("phrase").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    seen = seen.where((bad >= TERM_SUPPORT) | (bad > 0) & phrase.contains(" ") | (good >= TERM_SUPPORT) & phrase.contains(" ")).persist()
    neighbours = seen.where(phrase.contains(" ") & (bad > 0)).groupBy(F.substring_index("phrase", " ", 1).alias("phrase")).agg(F.count("*").alias("neighbours"))
    likely = seen.where(~phrase.contains(" ") & (bad >= max(TERM_SUPPORT, TERM_SHARE * toxic)) & (odds(1) >= TERM_LOG_ODDS)).join(neighbours, "phrase").where(F.col("neighbours") >= F.least(0.5 * bad, F.lit(TERM_NEIGHBOURS)))
    # A term needs TERM_SUPPORT of a bounded number of rows, so the list is bounded too.
    terms = {r.phrase: r.weight for r in likely.select("phrase", odds(0).alias("weight")).collect()}
    has_term = F.arrays_overlap(F.split("phrase", " "), F.array(*[F.lit(t) for t in sorted(terms) or [""]]))
    harmless = seen.where(phrase.contains(" ") & (good >= TERM_SUPPORT) & (good > 10 * bad) & has_term)
    exceptions = tuple(sorted(r.phrase for r in harmless.select("phrase").collect()))
    seen.unpersist()

    raw = Lexicon(terms, exceptions, (), ())
    levels = sorted((r.level, r.toxic) for r in labelled.select("toxic", _levels(raw)(F.col("text")).alias("level")).collect())
    labelled.unpersist()
    return raw._replace(**dict(zip(("levels", "chances"), fit_curve(levels, base))))


def fit_curve(levels: list[tuple[float, int]], base: float, least: int = 20) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """A rising step curve of the chance of label 1 by level: where each step starts, and its chance.

    Level 0 is a step of its own; every other holds at least so many rows, if
    there are as many.
    """
    steps: list[list[float]] = [[0.0, 0, 0]]
    for value, label in sorted(levels):
        if value > 0 and (steps[-1][0] == 0 or steps[-1][1] >= least and value > last):
            steps.append([value, 0, 0])
        steps[-1][1] += 1
        steps[-1][2] += label
        last = value
    if len(steps) > 2 and steps[-1][1] < least:
        _, n, ones = steps.pop()
        steps[-1][1:] = [steps[-1][1] + n, steps[-1][2] + ones]
    if len(steps) > 1:
        steps[1][0] = 1e-9  # a longer text than any seen still holds a term
    chance = lambda step: (step[2] + base) / (step[1] + 1)
    merged: list[list[float]] = []
    for step in steps:
        merged.append(step)
        while len(merged) > 1 and chance(merged[-2]) > chance(merged[-1]):
            _, n, ones = merged.pop()
            merged[-1][1:] = [merged[-1][1] + n, merged[-1][2] + ones]
    return tuple(s[0] for s in merged), tuple(chance(s) for s in merged)


def _levels(lexicon: Lexicon):
    """The level of each text, or its chance if the lexicon has a curve."""
    matcher_of: dict[int, Matcher] = {}

    def levels(texts: pa.Array) -> pa.Array:
        if lexicon.terms and not matcher_of:
            matcher_of[0] = Matcher(lexicon)
        out = np.zeros(len(texts))
        for k, text in enumerate(texts if matcher_of else ()):
            folded = fold(text.as_py() or "")
            weight = matcher_of[0].weight(folded)
            out[k] = level(weight, folded.count(" ")) if weight else 0.0
        if lexicon.levels:
            out = np.array(lexicon.chances)[np.searchsorted(lexicon.levels, out, side="right") - 1]
        return pa.array(out)

    return F.arrow_udf(levels, "double")


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The chance, from 0 to 1, that a text is toxic.

    Only the text counts. Null and empty texts, like all texts without a term,
    get the curve's lowest value.
    """
    return _levels(lexicon)(text)
