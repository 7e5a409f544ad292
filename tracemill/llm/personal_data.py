"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks find what is written by the book. A semi-Markov
conditional random field adds what is not, such as a phone number without its
plus sign: it scores whole candidate spans, by their digits, signs, shape and
the word before, and a dynamic program chooses boundaries and kinds together.
It is trained on what the patterns find, partly with their tell-tale signs
taken away.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import Iterator, NamedTuple, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Signs left out or replaced in copies of the training windows.
DISGUISES = {"email": ("@", "(at)"), "ip": (".", "-"), "card": ("-", "."), "phone": ("+", "")}

#: Windows of text that the model is trained on, at most; they come from documents picked by hash.
TRAINING_WINDOWS = 1_500
LONGEST_SPAN, LONGEST_RUN = 5, 40
SURE = 0.95
_WORD = re.compile(r"[^ \t-\r]+")
_TELLING = re.compile(r"[0-9@]")
#: What people write for the @ of an address, as in name(at)host or name [at] host.
_AT = re.compile(r"\s?[(\[{<]\s?[Aa][Tt]\s?[)\]}>]\s?")
#: A digit, an @ or a sign for it; starts with a plain set of characters, which is fast to search for.
_CANDIDATE = re.compile(r"[0-9@(\[{<](?:(?<=[0-9@])|\s?[Aa][Tt]\s?[)\]}>])")
_BLANKS = " \t\n\r\x0b\x0c"

SPANS = "array<struct<kind:string, start:int, end:int, by_pattern:boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches that pass their checks, by start and kind. A match that fails is not tried in part."""
    if not _TELLING.search(text):
        return []
    kinds = [k for k in KINDS if {"email": "@", "phone": "+"}.get(k, "") in text]
    found = [Span(kind, m.start(), m.end()) for kind in kinds for m in _PATTERNS[kind].finditer(text) if _holds(kind, m[0])]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


class Word(NamedTuple):
    text: str
    start: int


def _telling_words(text: str) -> Iterator[Word]:
    """Words with a digit or @ in them. A sign for an @ and the words on both sides of it are one word."""
    place = 0
    while m := _CANDIDATE.search(text, place):
        start = m.start()
        if m.end() > start + 1 and start - 1 > place and text[start - 1] in _BLANKS and text[start - 2] not in _BLANKS:
            start -= 1
        while start > place and text[start - 1] not in _BLANKS:
            start -= 1
        place = _WORD.match(text, start).end()
        while (sign := _AT.search(text, max(start, place - 6), place + 8)) and sign.start() <= place <= sign.end() and (after := _WORD.match(text, sign.end())):
            place = after.end()
        yield Word(text[start:place], start)


def telling_runs(text: str) -> Iterator[tuple[str, list[Word]]]:
    """Runs of neighbouring telling words, and the word before each run.

    Only such words can be in a span, so nothing else is looked at. Runs longer
    than LONGEST_RUN, as in tables of numbers, are cut.
    """
    before, run = "", []
    for word in _telling_words(text):
        start = word.start
        if run and (len(run) == LONGEST_RUN or text[run[-1].start + len(run[-1].text) : start].strip(_BLANKS)):
            yield before, run
            run = []
        if not run:
            before = text[max(0, start - 30) : start].split()[-1:] or [""]
            before = before[0].lower()
        run.append(word)
    if run:
        yield before, run


def _trimmed(words: list[Word]) -> tuple[int, int]:
    """The span from the first to the last word, without punctuation around it."""
    whole_end = words[-1].start + len(words[-1].text)
    lead = len(words[0].text) - len(words[0].text.lstrip(".,;:!?\"'<>[]{}*&%$#=|"))
    trail = len(words[-1].text) - len(words[-1].text.rstrip(".,;:!?\"'<>[]{}*&%$#=|"))
    return words[0].start + lead, whole_end - trail


def _features(before: str, words: list[Word]) -> tuple[str, ...]:
    text = _AT.sub("(at)", " ".join(w.text for w in words)).strip(".,;:!?\"'<>[]{}*&%$#=|")
    digits = re.sub("[^0-9]", "", text)
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", text))
    letters = sum(c.isalpha() for c in text)
    return (
        "any", f"digits {min(len(digits), 20)}", f"letters {min(letters, 3)}", f"words {len(words)}", f"shape {shape[:24]}", f"runs {re.sub('9+', '9', shape)[:16]}",
        f"signs {''.join(sorted(set(re.sub('[^@+().-]', '', text))))}", f"luhn {len(digits) >= 14 and passes_luhn(digits)}", f"before {before}",
        f"bytes {shape.count('.') == 3 and not letters and all(p.isdigit() and int(p[-9:]) <= 255 for p in text.split('.'))}",
    )


class Model:
    """Weights of span features for each kind; kind 0 is a word outside any span."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(KINDS) + 1))

    def __reduce__(self):
        return _restore, (dict(self.weights),)

    def lattice(self, before: str, run: list[Word]) -> dict[tuple[int, int], tuple[tuple[str, ...], np.ndarray]]:
        """Features and scores by kind of every candidate span (first word, one past the last)."""
        out = {}
        for a in range(len(run)):
            for b in range(a + 1, min(a + LONGEST_SPAN, len(run)) + 1):
                features = _features(before if a == 0 else run[a - 1].text[-12:].lower() if run[a - 1].text.isalpha() else "#", run[a:b])
                scores = sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(KINDS) + 1))
                if b > a + 1:
                    scores = np.concatenate([[-np.inf], scores[1:]])
                out[a, b] = features, scores
        return out

    @staticmethod
    def chances(lattice: dict, n: int) -> dict[tuple[int, int], np.ndarray]:
        """The probability of each candidate span and kind, over all ways to divide the run."""
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0.0
        for (a, b), (_, scores) in sorted(lattice.items(), key=lambda x: x[0][1]):
            ahead[b] = np.logaddexp(ahead[b], ahead[a] + np.logaddexp.reduce(scores))
        for (a, b), (_, scores) in sorted(lattice.items(), key=lambda x: -x[0][0]):
            behind[a] = np.logaddexp(behind[a], behind[b] + np.logaddexp.reduce(scores))
        return {(a, b): np.exp(ahead[a] + scores + behind[b] - ahead[n]) for (a, b), (_, scores) in lattice.items()}

    def learn(self, runs: list[tuple[str, list[Word], dict[tuple[int, int], int]]], rounds: int = 5, rate: float = 0.3) -> None:
        """Raises the likelihood of the given spans (kind by first word and one past the last) by gradient steps."""
        for k in range(rounds):
            for before, run, spans in runs:
                lattice = self.lattice(before, run)
                inside = {i for a, b in spans for i in range(a, b)}
                truth = spans | {(i, i + 1): 0 for i in range(len(run)) if i not in inside}
                for at, chance in self.chances(lattice, len(run)).items():
                    step = -chance
                    if at in truth:
                        step[truth[at]] += 1
                    if np.abs(step).max() > 1e-3:
                        for f in lattice[at][0]:
                            self.weights[f] += rate / (1 + k) * step

    def spans(self, before: str, run: list[Word]) -> list[Span]:
        """The best division's spans of which the model is SURE."""
        lattice = self.lattice(before, run)
        best: list[tuple[float, Optional[tuple[int, int, int]]]] = [(0.0, None)] + [(-np.inf, None)] * len(run)
        for (a, b), (_, scores) in sorted(lattice.items(), key=lambda x: x[0][1]):
            kind = int(scores.argmax())
            if best[a][0] + scores[kind] > best[b][0]:
                best[b] = best[a][0] + scores[kind], (a, b, kind)
        out, at, chances = [], len(run), None
        while at:
            a, b, kind = best[at][1]
            if kind:
                chances = chances or self.chances(lattice, len(run))
                if chances[a, b][kind] >= SURE:
                    out.append(Span(KINDS[kind - 1], *_trimmed(run[a:b])))
            at = a
        return out[::-1]


def _restore(weights: dict[str, np.ndarray]) -> Model:
    model = Model()
    model.weights.update(weights)
    return model


def _labelled_runs(text: str) -> Iterator[tuple[str, list[Word], dict[tuple[int, int], int]]]:
    found = pattern_spans(text)
    for before, run in telling_runs(text):
        spans, taken = {}, set()
        for s in found:
            own = [k for k, w in enumerate(run) if w.start < s.end and w.start + len(w.text) > s.start]
            if own and len(own) <= LONGEST_SPAN and not taken & set(own):
                taken |= set(own)
                spans[own[0], own[-1] + 1] = KINDS.index(s.kind) + 1
        yield before, run, spans


def _disguised(run: list[Word], spans: dict[tuple[int, int], int]) -> list[Word]:
    out = list(run)
    for (a, b), kind in spans.items():
        for k in range(a, b):
            out[k] = Word(run[k].text.replace(*DISGUISES[KINDS[kind - 1]]) or run[k].text, run[k].start)
    return out


def train(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> Model:
    """Trains the model on at most so many texts with digits or @ (columns doc_id, text), cut to what surrounds those."""
    around = F.regexp_extract_all("text", F.lit(r"(\S*[ ]?\S*[0-9@]\S*(?:[ ]\S*[0-9@]\S*)*)"), 1)
    picked = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("doc_id", "text").alias("order"), F.concat_ws("\n", F.slice(around, 1, 4)).alias("text")).orderBy("order", "text").limit(windows)
    model, runs = Model(), []
    for row in picked.collect():
        for before, run, spans in _labelled_runs(row.text):
            if all(_TELLING.search(w.text) for w in run):
                runs.append((before, run, spans))
                if spans:
                    runs.append((before, _disguised(run, spans), spans))
    model.learn(runs)
    return model


def personal_data(text: Column, model: Optional[Model] = None) -> Column:
    """The spans of personal data in each text, as code points, by start and kind.

    by_pattern tells the pattern matches, which all stay, from the spans that
    the model adds where no pattern matched. Null and empty texts have none.
    """

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py() or ""
            found = pattern_spans(text)
            spans = [(*s, True) for s in found]
            if model is not None:
                for before, run in telling_runs(text):
                    end = run[-1].start + len(run[-1].text)
                    near = [s for s in found if s.start < end and s.end > run[0].start]
                    if sum(sum(c.isdigit() for c in w.text) for w in run) >= 7 or any("at" in w.text.lower() or "@" in w.text for w in run):
                        spans += [(*s, False) for s in model.spans(before, run) if not any(s.start < f.end and s.end > f.start for f in near)]
            out.append([dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])))

    return F.arrow_udf(find, SPANS)(text)
