"""Conversation repair against a search of all edits. All turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from shopflow.llm import turn_repair
from shopflow.llm.workspace import Workspace

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def _texts(rng: random.Random, n: int) -> list[tuple]:
    turns = [(rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(["Yes.", "No!", "so", " ", None, "a? \t", "b\n"])) for _ in range(n)]
    return turns


def _plain(turns: list[tuple]) -> tuple:
    """All faults, and the cheapest repair by trying every edit of every turn."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, sha256(f"{r[1]}:{r[2]}".encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        kept = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    best: dict[str, tuple] = {"": (0, "", "")}
    for k in range(len(rows) + 1):
        for _ in range(3):  # insertions; more than two in a row never pay
            for made, (cost, audit, out) in list(best.items()):
                for new in ("user", "assistant"):
                    if re.fullmatch("(s?(ua)*u?)?", made + new[0]):
                        option = (cost + 2, audit + "I", out + f"\n{new}:")
                        best[made + new[0]] = min(best.get(made + new[0], option), option)
        if k == len(rows):
            break
        then: dict[str, tuple] = {}
        _, role, text = rows[k]
        for made, (cost, audit, out) in best.items():
            options = [(made, (cost + 3, audit + "D", out))]
            if faults[k] not in ("blank", "duplicate"):
                more = cost + (faults[k] == "truncated")
                options += [(made + new[0], (more + 2, audit + "R", out + f"\n{new}:{text}")) for new in ("user", "assistant")]
                options += [(made + role[:1], (more, audit + "K", out + f"\n{role}:{text}"))] if role[:1] in tuple("sua") else []
            for name, option in options:
                if re.fullmatch("(s?(ua)*u?)?", name):
                    then[name] = min(then.get(name, option), option)
        best = then
    cost, audit, out = min(v for k, v in best.items() if re.fullmatch("(s?(ua)+)?", k))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(out[1:].encode()).hexdigest()


@pytest.mark.parametrize("block", [1, 3, 512])
def test_repair_equals_trying_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(block)
    conversations = {i: _texts(rng, rng.randint(1, 8)) for i in range(120)}
    rows = [(i, *t, "note") for i, turns in conversations.items() for t in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    repairs = turn_repair.find_repairs(turns, Workspace(spark, "test"))
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.repaired_digests(turn_repair.repaired_turns(turns, repairs)).collect()}
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, sha256().hexdigest())) for r in repairs.collect()}
    assert got == {i: _plain(turns) for i, turns in conversations.items()}


def test_long_conversation_and_none(spark):
    n = 3001
    rows = [(5, i, ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(n) if i != 1000]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = turn_repair.find_repairs(turns, Workspace(spark, "test"))
    (row,) = repairs.collect()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 4) and len(row.audit) == n + 1
    roles = [r.role for r in turn_repair.repaired_turns(turns, repairs).orderBy("number").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert turn_repair.find_repairs(spark.createDataFrame([], SCHEMA), Workspace(spark, "test")).count() == 0
