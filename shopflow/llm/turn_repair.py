"""Repair conversations whose turns are missing, repeated, blank, cut off or out of order.

A repaired conversation has the roles system (at most once, at the start), then user
and assistant in turn, ending with the assistant; it may also be empty. Of all ways
to get there, the one with the least cost is found as the lightest derivation of a
weighted deduction system, with Knuth's agenda: an item says how many turns are
settled and which role came last, and a deduction applies one edit. Items are taken
from the agenda in the order of their weight, so each is final when it is taken.

The weight is (cost, turns settled, edits so far). An edit either costs something
or settles a turn, so no deduction makes an item lighter, and of two derivations of
one item the lighter stays the lighter whatever follows. (Of two that cost the same,
neither's edits can be the start of the other's: it would lack the others' insertions,
which cost.)

Long conversations are cut into blocks. Blocks are solved on their own, for every role
that can stand before and after them, and a second agenda joins these results: there
a deduction has two premises, what is settled before the block and the block's own item.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopflow.llm.ranking import with_places
from shopflow.llm.workspace import Workspace

BLOCK = 512  # turns solved together
SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs; a turn that is cut off adds its own unless deleted
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"  # the role before
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
Weight = tuple[int, int, str]
Moves = dict[tuple[str, str], Weight]


def lightest(start: str, deduce: Callable[[int, str], Iterator[tuple[int, int, str, str]]]) -> dict[tuple[int, str], Weight]:
    """Weights of all items that follow from ``start``, each by its lightest derivation.

    ``deduce`` gives, for an item (turns settled, last role), the cost, the turns and
    the edits that each deduction adds, and the new last role.
    """
    agenda: list[tuple[int, int, str, str]] = [(0, 0, "", start)]
    found: dict[tuple[int, str], Weight] = {}
    while agenda:
        cost, settled, edits, role = heapq.heappop(agenda)
        if (settled, role) in found:
            continue
        found[settled, role] = cost, settled, edits
        for more, turns, edit, new in deduce(settled, role):
            if (settled + turns, new) not in found:
                heapq.heappush(agenda, (cost + more, settled + turns, edits + edit, new))
    return found


@lru_cache(maxsize=10_000)
def solve_block(codes: str) -> Moves:
    """The lightest edits of a block of turns for each pair of roles before and after it.

    A turn's code is the first letter of its role (``x``: any other role), as a capital
    if the turn is cut off, or ``-`` if it must be deleted.
    """

    def deduce(settled: int, role: str) -> Iterator[tuple[int, int, str, str]]:
        yield INSERT, 0, "I", FOLLOWS[role]
        if settled == len(codes):
            return
        code = codes[settled]
        yield DELETE, 1, "D", role
        if code != "-":
            own, cut_off = code.lower(), CUT_OFF * code.isupper()
            yield REROLE + cut_off, 1, "R", FOLLOWS[role]
            if own == FOLLOWS[role] or (own == SYSTEM and role == START):
                yield KEEP + cut_off, 1, "K", own

    moves = {}
    for before in FOLLOWS:
        for (settled, after), weight in lightest(before, deduce).items():
            if settled == len(codes):
                moves[before, after] = weight
    return moves


def join_blocks(blocks: list[Moves]) -> tuple[int, str]:
    """The cost and edits of the lightest repair of a whole conversation."""

    def deduce(settled: int, role: str) -> Iterator[tuple[int, int, str, str]]:
        if settled < len(blocks):
            for (before, after), (cost, _, edits) in blocks[settled].items():
                if before == role:
                    yield cost, 1, edits, after

    found = lightest(START, deduce)
    cost, _, edits = min(found[len(blocks), role] for role in (START, ASSISTANT) if (len(blocks), role) in found)
    return cost, edits


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solved = [[(*pair, w[0], w[2]) for pair, w in solve_block(c).items()] for c in batch.column("codes").to_pylist()]
        moves = [[dict(zip(("before", "after", "cost", "edits"), m, strict=True)) for m in ms] for ms in solved]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(moves, MOVES_TYPE)], names=["conv_id", "block", "moves"])


MOVES_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))


def _join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = []
        for blocks in batch.column("blocks").to_pylist():
            moves = [{(m["before"], m["after"]): (m["cost"], 0, m["edits"]) for m in b["moves"]} for b in blocks]
            best.append(join_blocks(moves))
        costs, edits = ([b[k] for b in best] for k in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(edits, pa.string())], names=["conv_id", "cost", "audit"])


def _initial(role: str = "role"):
    first = F.left(F.col(role), F.lit(1))
    return F.when(first.isin(SYSTEM, USER, ASSISTANT), first).otherwise("x")


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with what orders and judges them: a digest, the role's initial, blank and cut-off marks."""
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    return turns.select(
        "conv_id",
        "turn",
        F.sha2(F.concat("role", F.lit(":"), "text"), 256).alias("digest"),
        _initial().alias("initial"),
        (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
    )


def find_repairs(turns: DataFrame, space: Workspace) -> DataFrame:
    """What is wrong with each conversation, and the lightest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (long), ``role`` and ``text``; other columns are
    ignored. Turns stand by ``turn``, nulls first, and by a digest of role and text where
    it is equal; a null role or text counts as one space. Returns one row per
    conversation: ``gaps`` (numbers missing between the first and last turn), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours
    whose roles can't follow each other), ``cost`` and ``audit``, the edits in order: K
    (keep), R (change the role), D (delete) and I (insert an empty turn). Of equally
    cheap repairs the one with the alphabetically first edits is taken. An empty table
    gives no rows.
    """
    marked = space.save(_marked(_filled(turns)), "marked")
    placed = space.save(with_places(marked, "conv_id", ["turn", "digest"], space, "dealt"), "placed")
    # The first turn with its role and text, and the role before it, come by place, so that no join has a hot key.
    first = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("new"))
    before = placed.select("conv_id", (F.col("place") + 1).alias("place"), F.col("initial").alias("before"))
    judged = placed.join(first, ["conv_id", "place"], "left").join(before, ["conv_id", "place"], "left")
    letter = F.when(F.col("cut_off"), F.upper("initial")).otherwise(F.col("initial"))
    judged = judged.select(
        "conv_id",
        "turn",
        "place",
        "blank",
        (~F.col("blank") & F.col("new").isNull()).alias("duplicate"),
        (~F.col("blank") & F.col("new").isNotNull() & F.col("cut_off")).alias("truncated"),
        (~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        F.when(F.col("blank") | F.col("new").isNull(), "-").otherwise(letter).alias("code"),
    )
    judged = space.save(judged, "judged")
    counts = [F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = judged.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *counts)

    block = F.call_function("div", F.col("place"), F.lit(BLOCK)).alias("block")
    codes = F.array_sort(F.collect_list(F.struct("place", "code")))
    blocks = judged.groupBy("conv_id", block).agg(F.array_join(codes["code"], "").alias("codes"))
    key = dict(turns.dtypes)["conv_id"]
    moves = "array<struct<before:string,after:string,cost:bigint,edits:string>>"
    solved = blocks.mapInArrow(_solve, f"conv_id {key}, block long, moves {moves}")
    whole = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "moves"))).alias("blocks"))
    best = whole.mapInArrow(_join, f"conv_id {key}, cost long, audit string")
    return space.save(faults.join(best, "conv_id"), "repairs")


def _filled(turns: DataFrame) -> DataFrame:
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts)


def _rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come in a row before its turns."""
    names = {USER: "user", ASSISTANT: "assistant"}

    def rows() -> Iterator[tuple]:
        edits: Iterator[str] = iter("")
        conv, number, last = None, 0, START

        def inserted(waiting: Iterator[str]) -> Iterator[str]:
            """Roles of the turns to insert here; stops after the edit of the next turn of the input."""
            nonlocal edit, last
            for edit in waiting:
                if edit != "I":
                    return
                last = FOLLOWS[last]
                yield names[last]

        edit = ""
        for batch in batches:
            for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if audit is not None:
                    for new in inserted(edits):
                        yield conv, number, new, "", "I"
                        number += 1
                    conv, number, last, edits = conv_id, 0, START, iter(audit)
                    continue
                for new in inserted(edits):
                    yield conv, number, new, "", "I"
                    number += 1
                if edit != "D":
                    last = role[0] if edit == "K" else FOLLOWS[last]
                    yield conv, number, role if edit == "K" else names[last], text, edit
                    number += 1
        for new in inserted(edits):
            yield conv, number, new, "", "I"
            number += 1

    for some in itertools.batched(rows(), 5000):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], names=["conv_id", "number", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``number`` (from 0), ``role``, ``text`` and the turn's ``edit``.

    ``repairs`` is the result of :func:`find_repairs` for the same turns. The turns of a
    conversation are next to each other and in order. They pass one by one, so a
    conversation may be longer than a task's memory.
    """
    filled = _filled(turns)
    digest = F.sha2(F.concat("role", F.lit(":"), "text"), 256)
    rows = filled.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", digest.alias("digest"), "role", "text")
    none = F.lit(None).cast("string")
    rows = repairs.select("conv_id", "audit", F.lit(None).cast("long"), none, none, none).toDF(*rows.columns).union(rows)
    order = ["conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "digest"]
    kinds = {"number": LongType(), "role": StringType(), "text": StringType(), "edit": StringType()}
    schema = StructType([turns.schema["conv_id"], *(StructField(n, t) for n, t in kinds.items())])
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_rewrite, schema)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state, done = None, None, []
    for batch in batches:
        for conv_id, number, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "number", "role", "text")), strict=True):
            if number == 0:
                if state is not None:
                    done.append((conv, state.hexdigest()))
                conv, state = conv_id, sha256()
            state.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["conv_id", "repaired_sha256"])
            done = []
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([state.hexdigest()])], names=["conv_id", "repaired_sha256"])


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for a direct result of :func:`repaired_turns`.

    Conversations without any turn left have no row.
    """
    schema = StructType([repaired.schema["conv_id"], StructField("repaired_sha256", StringType())])
    return repaired.mapInArrow(_digests, schema)
