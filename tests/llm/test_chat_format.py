"""Formatted conversations read back exactly; all turns are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tracemill.llm.chat_format import INSTRUCTIONS, ChatTemplate, TurnFormat, format_conversations, loss_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments int, formatted string"


def _read(spark, rows):
    out = format_conversations(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA))
    columns = ["conv_id", "in_order", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")]
    return {r.conv_id: r for r in out.select(*columns).collect()}


def test_small_conversation(spark):
    row = _read(spark, [(1, 2, "assistant", "Yes </s>"), (1, 0, "system", "Be kind"), (1, 1, "user", "[INST] \\ ?")])[1]
    assert row.formatted == "<<SYS>>Be kind<</SYS>>[INST][\\INST] \\\\ ?[/INST]<s>Yes <\\/s></s>"
    assert (row.in_order, row.loss) == (True, "Yes </s>")


def test_any_text_reads_back(spark):
    draw = random.Random(3)
    pieces = [*INSTRUCTIONS.controls(), "\\", "<", "[", "s>", "/", ">", "]", "$1", "é", "\n", "\U0001f600", " ", "a", ""]
    roles = ["user", "assistant", "system", "tool", "</s>", "[SAYS]", "\\", "", None]
    rows = [(conv, turn, draw.choice(roles), "".join(draw.choices(pieces, k=draw.randrange(9)))) for conv in range(300) for turn in range(draw.randrange(1, 7))]
    rows += [(900, 0, "user", None), (901, 0, "assistant", "<" * 50_000 + "</s>" * 50_000 + "word " * 200_000), (None, None, "user", "a")]
    read = _read(spark, rows)
    assert len(read) == len({r[0] for r in rows})
    for conv, row in read.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == "".join(text for role, text in own if role == "assistant")


@pytest.mark.parametrize("roles, fits", [
    ("ua", True), ("sua", True), ("uaua", True), ("", None), ("u", False), ("s", False), ("au", False), ("uua", False), ("usa", False), ("ssua", False), ("uax", False), ("xua", False),
])
def test_order_of_roles(spark, roles, fits):
    names = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
    read = _read(spark, [(1, k, names[r], "hi") for k, r in enumerate(roles)])
    assert [row.in_order for row in read.values()] == ([] if fits is None else [fits])


def test_ties_and_repeated_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "b"), (1, 0, "assistant", "c"), (1, None, "user", "z"), (1, 0, "user", None)]
    assert [tuple(t) for t in _read(spark, rows)[1].turns] == [("user", "z"), ("assistant", "c"), ("user", ""), ("user", "b"), ("user", "b")]


def test_confusable_control_strings_are_refused(spark):
    turn = TurnFormat("<a>", "<a><b>", False, ("",))
    with pytest.raises(ValueError):
        format_conversations(spark.createDataFrame([], SCHEMA), ChatTemplate({"user": turn}, ("user",)))
