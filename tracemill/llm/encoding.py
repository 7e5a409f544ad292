"""Byte-level BPE encoding with a cache of text pieces.

A byte-level BPE tokenizer first cuts a text at fixed places (before a word
with its leading space, around punctuation, around line ends) and encodes each
piece by itself. Cutting there beforehand gives the same ids and lets pieces
that recur be encoded once per worker.
"""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

CACHED_PIECES = 1_000_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ſ"
# A run of letters or of ASCII digits and signs ends a piece only where the
# tokenizer's own pattern must end one; all else runs on to the next white space.
_PIECE = re.compile(
    rf" ?[{_LETTERS}]++(?![^\x00-\x7f])"
    r"| ?[!-&(-@\[-`{-~]++(?![^\x00-\x7f]|')"
    r"|[ \t-\r]+(?![^ \t-\r])"
    r"| ?[^ \t-\r]+"
    r"|[ \t-\r]"
)
# White space outside ASCII, which only the tokenizer itself places rightly.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class Encoder:
    """Encodes texts to little-endian unsigned ids with the tokenizers library."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(tokenizer_path, encoding="utf-8") as f:
            settings = {k: v for k, v in json.load(f).items() if k != "model"}
        first = settings.get("pre_tokenizer") or {}
        self.cuts = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space") and not settings.get("normalizer")
        self.added = [t["content"] for t in settings.get("added_tokens") or []]
        self.cache: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        if not piece.removeprefix(" ").isalpha():
            return self._ids(piece)
        # One word is cut no further, so the vocabulary's merges apply to it at once.
        letters = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return np.array([token.id for token in self.tokenizer.model.tokenize(letters)], dtype=self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of one whole text, without special tokens."""
        if not self.cuts or any(a in text for a in self.added) or not text.isascii() and _WIDE_SPACE.search(text):
            return self._ids(text)
        pieces, cache = _PIECE.findall(text), self.cache
        new = {p: self._piece_ids(p) for p in set(pieces).difference(cache)}
        if len(cache) < CACHED_PIECES:
            cache.update(new)
            new = {}
        return b"".join([new[p] if p in new else cache[p] for p in pieces] if new else map(cache.__getitem__, pieces))


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = Encoder(tokenizer_path)
    return _encoders[tokenizer_path]
