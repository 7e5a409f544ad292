"""Conversation repair against a search through all edits; all turns are made up."""

import random
import re

import pytest

from tracemill.llm import turn_repair
from tracemill.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"
SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def all_repairs(rows, faults, inserts=4):
    """Every repair with few insertions: (cost, letters, repaired rows), tried one by one."""
    def grow(n, cost, letters, done, left):
        roles = "".join(r[:1] for r, _ in done)
        # What comes before a sound ending has to be the start of something sound.
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if n == len(rows) and SOUND.fullmatch(roles):
            yield cost, letters, done
        if left:
            for role in ("user", "assistant"):
                yield from grow(n, cost + 3, letters + "I", [*done, (role, "")], left - 1)
        if n < len(rows):
            (role, text), more = rows[n], 3 * (faults[n] == "truncated")
            yield from grow(n + 1, cost + 4, letters + "D", done, left)
            if faults[n] not in ("blank", "duplicate"):
                yield from grow(n + 1, cost + more, letters + "K", [*done, (role, text)], left)
                for new in ("user", "assistant"):
                    yield from grow(n + 1, cost + 3 + more, letters + "R", [*done, (new, text)], left)

    return min(grow(0, 0, "", [], inserts))


@pytest.mark.parametrize("piece_rows", [1024, 2])
def test_equals_the_best_of_all_repairs(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(turn_repair, "PIECE_ROWS", piece_rows)
    draw, talks = random.Random(8), {}
    for conv in range(250):
        talks[conv] = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(["Hi.", "So", "Why?", "No!\n", " ", "", f"{k}."])) for k in range(draw.randrange(1, 7))]
    data = [(conv, k, role, text, "x", "y") for conv, rows in talks.items() for k, (role, text) in enumerate(rows)]
    rows, edits = repair_conversations(spark.createDataFrame(data, SCHEMA).repartition(3))
    found = {conv: [] for conv in talks}
    for r in sorted(edits.collect(), key=lambda r: (r.conv_id, r.step)):
        found[r.conv_id].append(r)
    faults = {conv: [] for conv in talks}
    for r in sorted(rows.collect(), key=lambda r: r.place):
        faults[r.conv_id].append(r.fault)
    for conv, talk in talks.items():
        assert faults[conv] == faults_of(talk)
        cost, letters, repaired = all_repairs(talk, faults[conv])
        assert (sum(r.cost for r in found[conv]), "".join(r.edit for r in found[conv])) == (cost, letters), talk
        assert [(r.role, r.text) for r in found[conv] if r.edit != "D"] == repaired


def test_nulls_ties_and_an_empty_table(spark):
    data = [(1, None, None, "Hi."), (1, 0, "user", None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (None, 0, "user", "So?")]
    table = spark.createDataFrame([(*r, "", "") for r in data], SCHEMA)
    rows, edits = repair_conversations(table)
    assert [r.fault for r in sorted(rows.where("conv_id = 1").collect(), key=lambda r: r.place)] == [None, "blank", None, "duplicate", None]
    letters = {}
    for r in sorted(edits.collect(), key=lambda r: r.step):
        letters[r.conv_id] = letters.get(r.conv_id, "") + r.edit
    assert letters == {1: "DDKDK", None: "KI"}
    assert repair_conversations(table.limit(0))[1].count() == 0


def test_long_conversation(spark):
    data = [(5, k, "user" if k % 3 else "assistant", f"{k}." + "word " * 50 + ".", "", "") for k in range(6000)]
    _, edits = repair_conversations(spark.createDataFrame(data, SCHEMA))
    roles = "".join(r.role[0] for r in sorted(edits.collect(), key=lambda r: r.step) if r.edit != "D")
    assert SOUND.fullmatch(roles)
    assert edits.where("place is not null").count() == 6000
