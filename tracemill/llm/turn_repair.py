"""Repairing the structure of conversations: the cheapest edits that make the turns alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each row is kept (cost 0), given the role user or
assistant (3) or deleted (4), and turns without text can be inserted anywhere (3).
Blank rows and rows that repeat an earlier role and text have to go. A row whose
text breaks off, that is, does not end in ``.``, ``!`` or ``?``, costs 3 more unless
it is deleted. Of equally cheap repairs the one with the least edit letters (D, I,
K, R in order) is chosen.

The search is a lightest derivation: an item says that the first n rows are
repaired and which role came last, an edit derives an item from another one, and an
agenda pops items by (cost, letters). Both only grow along a derivation, so an item
is final once popped, and the search ends when its goals are: all rows repaired,
with each role that can come last.

Rows are put into one order of conversation, turn, role and text, nulls first, and
numbered by their place in it. Conversations are repaired in pieces of consecutive
places, from each role that a piece may come after, and a last step derives the
whole repair from those of the pieces. So many tasks share the work on a very long
conversation, and only its edit letters come together.

A null role or text counts as a single space, so such a text is blank and such a
role fits nowhere. A null conv_id is a conversation of its own. Other columns are
ignored.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from itertools import groupby
from typing import Iterable, Iterator, NamedTuple, Optional

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tracemill.llm.workspace import Workspace

#: Rows of a conversation that are repaired at a time.
PIECE_ROWS = 1 << 10

KEEP, RENAME, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3
#: Which role initial may follow which; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: How many initials can come last after each one, itself included.
_ENDS_FROM = {"": 4, "s": 3, "u": 2, "a": 2}

#: White space and control codes 9 to 13 aside, a text's last character.
_LAST = r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z"


class Repair(NamedTuple):
    cost: int
    letters: str


def lightest(rows: str, after: str) -> dict[str, Repair]:
    """The best repair of some rows that come after a role initial, by the last initial that it leads to.

    Each row is one character: its role initial if it is sound (upper case if it
    breaks off), ``-`` or ``_`` if its role fits nowhere (sound, broken off), ``x`` if
    it has to go.
    """
    agenda, final, goals = [(0, "", 0, after)], {}, {}
    while agenda and len(goals) < _ENDS_FROM[after]:
        cost, letters, n, last = heapq.heappop(agenda)
        if (n, last) in final:
            continue
        final[n, last] = True
        if n == len(rows):
            goals[last] = Repair(cost, letters)
        edits = [(INSERT, "I", n, role) for role in FOLLOWS[last] if role in ROLES]
        if n < len(rows):
            edits.append((DELETE, "D", n + 1, last))
            if rows[n] != "x":
                initial, more = rows[n].lower(), BROKEN_OFF * (rows[n].isupper() or rows[n] == "_")
                if initial in FOLLOWS[last]:
                    edits.append((KEEP + more, "K", n + 1, initial))
                edits += [(RENAME + more, "R", n + 1, role) for role in FOLLOWS[last] if role in ROLES]
        for more, letter, to, role in edits:
            if (to, role) not in final:
                heapq.heappush(agenda, (cost + more, letters + letter, to, role))
    return goals


def _repair_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best repairs of each piece from every role initial that it may come after."""

    @lru_cache(20_000)
    def repairs(rows: str) -> list[dict]:
        return [{"after": after, "last": last, "cost": r.cost, "letters": r.letters} for after in FOLLOWS for last, r in lightest(rows, after).items()]

    kind = pa.list_(pa.struct([("after", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("letters", pa.string())]))
    for batch in batches:
        found = pa.array([repairs(rows) for rows in batch.column("kinds").to_pylist()], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "repairs"])


class _Path(NamedTuple):
    """A repair of a conversation's first pieces: its cost and each piece's letters."""

    cost: int
    letters: list[str]

    def beats(self, other: Optional[_Path]) -> bool:
        return other is None or self.cost < other.cost or self.cost == other.cost and "".join(self.letters) < "".join(other.letters)


def chain(pieces: Iterable[list[dict]]) -> list[str]:
    """The letters of the best repair of a whole conversation, from the repairs of its pieces in order."""
    best = {"": _Path(0, [])}
    for repairs in pieces:
        reached: dict[str, _Path] = {}
        for r in repairs:
            if r["after"] in best:
                before = best[r["after"]]
                path = _Path(before.cost + r["cost"], [*before.letters, r["letters"]])
                if path.beats(reached.get(r["last"])):
                    reached[r["last"]] = path
        best = reached
    chosen = None
    for end in ENDS:
        if end in best and best[end].beats(chosen):
            chosen = best[end]
    return chosen.letters


def _list_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of a conversation, from its pieces in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()), ("place", pa.int64())])
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    pieces, out = (p for batch in batches for p in zip(*(c.to_pylist() for c in batch.columns))), []
    for conv_id, own in groupby(pieces, key=lambda p: p[0]):
        own, last, step = list(own), "", 0
        for (_, place, kinds, _), letters in zip(own, chain(p[3] for p in own)):
            at = 0
            for letter in letters:
                role = None
                if letter == "K":
                    last = kinds[at].lower()
                elif letter != "D":
                    # Only one role can be put in after another: at the start and after s or a it is the user.
                    last = FOLLOWS[last][-1]
                    role = ROLES[last]
                out.append((conv_id, step, letter, role, None if letter == "I" else place + at))
                at, step = at + (letter != "I"), step + 1
            if len(out) > 50_000:
                yield table(out)
                out = []
    if out:
        yield table(out)


def _kind(fault: Column, initial: Column) -> Column:
    known = F.when(initial.isin("s", "u", "a"), initial)
    return (
        F.when(fault.isin("blank", "duplicate"), F.lit("x"))
        .when(fault == "truncated", F.coalesce(F.upper(known), F.lit("_")))
        .otherwise(F.coalesce(known, F.lit("-")))
    )


def find_faults(turns: DataFrame, work: Workspace) -> DataFrame:
    """The rows with their place in the order of all rows and their first fault: blank, duplicate, truncated or null."""
    spaced = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = work.store(spaced.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "rows")
    same = ["conv_id", "role", F.sha2("text", 256)]
    first = placed.groupBy(*same).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    end = F.regexp_extract("text", _LAST, 1)
    fault = F.when(end == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return placed.join(first, "place", "left").withColumn("fault", fault).drop("is_first")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds faults in rows of (conv_id, turn, role, text) and repairs them.

    Returns the rows with their place and fault, and the edits in order: conv_id,
    step (from 0), edit (one letter), the role and text after it (null if
    deleted), its cost, and the place of the row edited (null if inserted).
    """
    work = Workspace(turns.sparkSession, "turn-repair")
    rows = work.store(find_faults(turns, work), "faults")
    kinds = rows.select("conv_id", "place", _kind(F.col("fault"), F.substring("role", 1, 1)).alias("kind"))
    pieces = kinds.groupBy("conv_id", F.shiftright("place", PIECE_ROWS.bit_length() - 1).alias("piece")).agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("k"))
    pieces = pieces.select("conv_id", F.col("k")[0]["place"].alias("place"), F.array_join("k.kind", "").alias("kinds"))
    repaired = pieces.mapInArrow(_repair_pieces, "conv_id long, place long, kinds string, repairs array<struct<after:string,last:string,cost:long,letters:string>>")
    edits = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_list_edits, "conv_id long, step long, edit string, new_role string, place long")

    texts = rows.select("place", "role", "text", "fault")
    extra = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), BROKEN_OFF).otherwise(0)
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", RENAME).when(F.col("edit") == "I", INSERT).otherwise(KEEP)
    left = F.col("edit") != "D"
    return rows, edits.join(texts, "place", "left").select(
        "conv_id", "step", "edit", F.when(left, F.coalesce("new_role", "role")).alias("role"), F.when(left, F.coalesce("text", F.lit(""))).alias("text"),
        (price + extra).cast("long").alias("cost"), "place",
    )
