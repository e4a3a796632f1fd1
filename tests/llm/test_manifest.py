"""The manifest against a tree that is built in memory, level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopflow.llm import manifest as m
from shopflow.llm.workspace import Workspace


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and per leaf the runs on its way up with its place in each."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[k : k + 8] for k in range(0, len(level), 8)]
        for path, k in zip(paths, at, strict=True):
            path.append((k % 8, runs[k // 8]))
        level, at = [_hash("".join(r)) for r in runs], [k // 8 for k in at]
    return level[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    names = sorted({r[1] for r in rows}, key=lambda t: (t is not None, (t or "").encode()))
    groups = [sorted((r for r in rows if r[1] == t), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for t in names]
    trees = [_tree([r[2] for r in g]) for g in groups]
    root, upper = _tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, upper, strict=True):
        for (doc_id, _, leaf, claimed), path in zip(group, paths, strict=True):
            siblings = ""
            for place, run in path + above:
                siblings += "".join(run[:place] + run[place + 1 :])
                claimed = _hash("".join([*run[:place], claimed, *run[place + 1 :]]))
            out.append((doc_id, leaf, subroot, root, _hash(siblings), claimed))
    return out


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)
    monkeypatch.setattr(m, "BLOCK", 8**levels)
    sizes = {None: 9, "": 1, "de": 8, "en": 700, "Él": 65, "z": 64}
    rows = [(i * 7 % 1009 if i % 50 else None, t, _hash(f"{t}{i // 2}"), _hash(f"{t}{i // 2}{'x' * (i % 3 == 0)}")) for t, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, tree string, digest string, claimed string").repartition(5)
    got = [tuple(r) for r in m.manifest(table, Workspace(spark, "test")).collect()]
    assert sorted(got, key=str) == sorted(_expected(rows), key=str)
    assert {r[5] == r[3] for r in got} == {True, False}


def test_one_row_and_none(spark):
    schema = "doc_id long, tree string, digest string, claimed string"
    one = m.manifest(spark.createDataFrame([(1, "en", "ab", "ab")], schema), Workspace(spark, "test")).collect()
    assert [tuple(r) for r in one] == [(1, "ab", "ab", "ab", _hash(""), "ab")]
    assert m.manifest(spark.createDataFrame([], schema), Workspace(spark, "test")).count() == 0


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(1, "é", None), (1, "-", "")], "a long, b string, c string")
    got = [r[0] for r in df.select(m.row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [_hash("1:12:é-"), _hash("1:11:-0:")]
