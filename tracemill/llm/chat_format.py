"""Conversations as training text, with the parts that a model should learn marked.

A template states, for each role, the control strings around a turn, whether
its text counts in the loss, and which roles it may follow. format_conversations()
writes each conversation as a list of segments with a loss flag, and as one
string, which is the segments' texts joined. Only turn texts of roles in the loss
are flagged, never control strings.

Texts may hold anything, control strings too: a backslash is doubled, and one is
put inside each control string (``[\\INST]``), so that control strings in the
output are always the template's own. read_turns() gives back roles and texts
exactly.

The roles of a conversation run through a finite-state machine whose state is the
role of the last turn. ``in_order`` says whether it accepts them; conversations
out of order are formatted as well.

Turns are ordered by turn, role and text, nulls first, so ties and repeated rows
have a fixed place. A null or unknown role is written out by name (null: empty)
and never in order. A null text is empty. A null conv_id is a conversation of its
own. Other columns are ignored. A conversation is one training example, so its
text has to fit into one row.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F


class TurnFormat(NamedTuple):
    """Control strings before and after a turn, whether its text counts in the loss, and the roles before it ("" at the start)."""

    before: str
    after: str
    in_loss: bool
    follows: tuple[str, ...]


class ChatTemplate(NamedTuple):
    """Formats by role, the roles that may end a conversation, and control strings around the name and text of any other role."""

    turns: dict[str, TurnFormat]
    last: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def controls(self) -> list[str]:
        return [*self.other, *(c for turn in self.turns.values() for c in (turn.before, turn.after))]


INSTRUCTIONS = ChatTemplate(
    turns={
        "system": TurnFormat("<<SYS>>", "<</SYS>>", False, ("",)),
        "user": TurnFormat("[INST]", "[/INST]", False, ("", "system", "assistant")),
        "assistant": TurnFormat("<s>", "</s>", True, ("user",)),
    },
    last=("assistant",),
)


def _checked(template: ChatTemplate) -> ChatTemplate:
    """Control strings have to be told apart wherever one begins inside or right after another."""
    controls = template.controls()
    for one in controls:
        if len(one) < 2 or "\\" in one:
            raise ValueError(f"control string {one!r} is too short or has a backslash")
        for other in controls:
            if any(one[k:].startswith(other) or other.startswith(one[k:]) for k in range(one is other or one == other, len(one))):
                raise ValueError(f"control string {other!r} can begin inside {one!r}")
    return template


def _any_of(strings: list[str]) -> str:
    return "|".join(re.escape(s) for s in strings)


def escape(text: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """Text without any of the template's control strings; unescape() undoes it."""
    inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.controls())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inside, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(template: ChatTemplate) -> Column:
    """A turn's segments: control string, text, control string."""
    part = lambda text, in_loss=False: F.struct(text.alias("text"), F.lit(in_loss).alias("in_loss"))
    body, (opens, says, closes) = escape(F.col("text"), template), template.other
    out = F.array(part(F.concat(F.lit(opens), escape(F.col("role"), template), F.lit(says))), part(body), part(F.lit(closes)))
    for role, turn in template.turns.items():
        out = F.when(F.col("role") == role, F.array(part(F.lit(turn.before)), part(body, turn.in_loss), part(F.lit(turn.after)))).otherwise(out)
    return out


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the state machine accepts the roles; a step that it lacks leads to the null state, which has no way out."""
    steps = [f"{before}>{role}" for role, turn in template.turns.items() for before in turn.follows]
    end = F.aggregate(roles, F.lit(""), lambda state, role: F.when(F.concat(state, F.lit(">"), role).isin(steps), role))
    return F.coalesce(end.isin(*template.last), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """conv_id, in_order, segments (text and in_loss of each) and formatted, for each conversation of (conv_id, turn, role, text)."""
    _checked(template)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("conv_id", F.struct("turn", "role", "text", _segments(template).alias("segments")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = whole.select("conv_id", _in_order(F.col("t.role"), template).alias("in_order"), F.flatten("t.segments").alias("segments"))
    return whole.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTIONS) -> Column:
    """The turns (role and text of each) of a formatted conversation."""
    opens, says, closes = template.other
    before, after = _any_of([opens, *(t.before for t in template.turns.values())]), _any_of([closes, *(t.after for t in template.turns.values())])
    parts = [F.regexp_extract_all(formatted, F.lit(f"(?s)({before})(.*?)({after})"), F.lit(k)) for k in (1, 2)]

    def turn(mark: Column, body: Column) -> Column:
        name = F.substring_index(body, says, 1)
        role, text = name, F.substring(body, F.length(name) + len(says) + 1, F.length(body))
        for known, own in template.turns.items():
            role, text = F.when(mark == own.before, F.lit(known)).otherwise(role), F.when(mark == own.before, body).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.zip_with(*parts, turn)


def loss_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was before formatting."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: s["text"]), ""))
