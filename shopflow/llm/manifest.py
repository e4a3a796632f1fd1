"""A Merkle manifest of a whole table: one root that vouches for every row, and a proof for each.

The tree is worked through in the order of its nodes' labels ("time-forward
processing"). A label is the place of the node's last leaf and its level, so
children always come before their parent. In the first sweep each node sends its
digest to its parent through a queue ordered by label; in the second, reversed
sweep each node sends its children the part of their proof that lies above them.
A node is handled when its label is reached, so neither the tree nor a level of
it is ever held in memory.

Spark is the external part of the queue: it sorts the leaves by label and deals
them out in blocks of 4,096 neighbours. Messages within a block wait in a small
heap; a block's top digest is a leaf of the next step, which treats the tops of
4,096 blocks alike.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.ranking import with_places
from shopflow.llm.workspace import Workspace

ARITY = 8
LEVELS = 4  # of the tree that one step covers
BLOCK = ARITY**LEVELS
NODES = "tree string, block long, last long, level int, size long, children string, digest string, top boolean"
FOUND = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
ABOVE = "tree string, place long, proof string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over values in turn, each as its number of bytes, a colon and its text; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _height(size: int) -> int:
    """Levels above the leaves of a block in a tree of ``size`` leaves."""
    return next(h for h in range(LEVELS + 1) if ARITY**h >= size or h == LEVELS)


def _last(index: int, level: int, size: int) -> int:
    """The last leaf below the node with this index on its level."""
    return min((index + 1) * ARITY**level, size) - 1


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for some in itertools.batched(rows, 5000):
        arrays = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _send_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes over each block's leaves, which come ordered by tree, block and place."""

    def reached(queue: list[tuple], block: tuple, until: int | float) -> Iterator[tuple]:
        """Handle the nodes whose last leaf comes before ``until``."""
        while queue and queue[0][0] < until:
            last, level, *_ = queue[0]
            digests = []
            while queue and queue[0][:2] == (last, level):
                digests.append(heapq.heappop(queue)[3])
            children = "".join(digests)
            digest, index = _hash(children), last // ARITY**level
            top = level == _height(block[2])
            yield (*block[:2], last, level, block[2], children, digest, top)
            if not top:
                heapq.heappush(queue, (_last(index // ARITY, level + 1, block[2]), level + 1, index, digest))

    def sweep() -> Iterator[tuple]:
        queue: list[tuple] = []
        block = None
        for tree, number, place, size, digest in _rows(batches):
            if block != (tree, number, size):
                yield from reached(queue, block, float("inf"))
                block = (tree, number, size)
            yield from reached(queue, block, place)
            if size == 1:
                yield (tree, number, 0, 0, 1, None, digest, True)
            else:
                heapq.heappush(queue, (_last(place // ARITY, 1, size), 1, place, digest))
        yield from reached(queue, block, float("inf"))

    text, long = pa.string(), pa.int64()
    names = ["tree", "block", "last", "level", "size", "children", "digest", "top"]
    yield from _batches(sweep(), names, [text, long, long, pa.int32(), long, text, text, pa.bool_()])


def _send_down(leaves: bool):
    """Carry proofs from each block's top to its leaves; rows come in reversed order of labels, the top's proof first."""

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        queue: list[tuple] = []
        for tree, _, last, level, size, digest, doc_id, claimed in _rows(batches):
            if level > LEVELS:  # what the step above found for the block's top
                queue = [(0, 0, 0, digest)]
                continue
            _, _, place, above = heapq.heappop(queue)
            if level:
                index, width = last // ARITY**level, len(digest) // 64
                for k in range(width):
                    child = index * ARITY + k
                    heapq.heappush(queue, (-_last(child, level - 1, size), 1 - level, k, (k, digest, above)))
            elif leaves:
                yield (doc_id, digest, *_check(claimed, above))
            else:
                yield tree, last, _written(above)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, long = pa.string(), pa.int64()
        if leaves:
            names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
            yield from _batches(sweep(batches), names, [long, *[text] * 5])
        else:
            yield from _batches(sweep(batches), ["tree", "place", "proof"], [text, long, text])

    return run


def _written(above: tuple | str) -> str:
    """A proof as text: per level the place among the siblings and all their digests, then what was known at the top."""
    parts = []
    while isinstance(above, tuple):
        place, digests, above = above
        parts.append(f"{place}{digests}")
    return " ".join([*parts, above])


def _check(claimed: str, above: tuple | str) -> tuple[str, str, str, str]:
    """Subroot, root, digest of the proof, and the root that follows from ``claimed`` and the proof."""
    *levels, subroot, root = _written(above).split(" ")
    siblings = []
    for level in levels:
        at = 1 + 64 * int(level[0])
        siblings.append(level[1:at] + level[at + 64 :])
        claimed = _hash(level[1:at] + claimed + level[at + 64 :])
    return subroot, root, _hash("".join(siblings)), claimed


def _climb(leaves: DataFrame, space: Workspace, name: str) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Per step its leaves and the nodes above them, and each tree's root (``tree, digest``)."""
    steps, roots = [], []
    block = F.call_function("div", F.col("place"), F.lit(BLOCK))
    while True:
        leaves = leaves.withColumn("block", block)
        dealt = leaves.select("tree", "block", "place", "size", "digest").repartition("tree", "block")
        nodes = dealt.sortWithinPartitions("tree", "block", "place").mapInArrow(_send_up, NODES)
        nodes = space.save(nodes, f"{name}-nodes-{len(steps)}")
        steps.append((leaves, nodes))
        tops = nodes.where("top")
        roots.append(tops.where(F.col("size") <= BLOCK).select("tree", "digest"))
        blocks = F.call_function("div", F.col("size") + BLOCK - 1, F.lit(BLOCK)).alias("size")
        leaves = tops.where(F.col("size") > BLOCK).select("tree", F.col("block").alias("place"), blocks, "digest")
        if not leaves.limit(1).count():
            found = roots[0]
            for more in roots[1:]:
                found = found.union(more)
            return steps, found


def _descend(steps: list[tuple[DataFrame, DataFrame]], proofs: DataFrame, last: bool) -> DataFrame:
    """Extend the roots' ``proofs`` (``tree, place, proof``) down to all leaves; ``last`` checks them there."""
    tops = proofs
    for number in reversed(range(len(steps))):
        leaves, nodes = steps[number]
        final = last and number == 0
        own = [F.col("doc_id"), F.col("claimed")] if final else [F.lit(None).cast("long"), F.lit(None).cast("string")]
        none = [F.lit(None).cast("long"), F.lit(None).cast("string")]
        rows = leaves.select("tree", "block", "place", F.lit(0), "size", "digest", *own)
        rows = rows.union(nodes.where("level > 0").select("tree", "block", "last", "level", "size", "children", *none))
        rows = rows.union(proofs.select("tree", "place", F.lit(1 << 62), F.lit(LEVELS + 1), F.lit(0), "proof", *none))
        rows = rows.toDF("tree", "block", "last", "level", "size", "digest", "doc_id", "claimed").repartition("tree", "block")
        rows = rows.sortWithinPartitions("tree", "block", F.desc("last"), F.desc("level"))
        found = rows.mapInArrow(_send_down(final), FOUND if final else ABOVE)
        if number:  # trees that ended at the step below join it there
            ended = steps[number - 1][0].where(F.col("size") <= BLOCK).select(F.col("tree").alias("_tree")).distinct()
            found = found.union(tops.join(ended, F.col("tree").eqNullSafe(F.col("_tree"))).select(*tops.columns))
        proofs = found
    return proofs


def manifest(rows: DataFrame, space: Workspace) -> DataFrame:
    """The table's root, and each row's proof checked against the digest ``claimed`` for it.

    ``rows`` has ``doc_id`` (long), ``tree`` (string: rows of one value form a
    subtree), ``digest`` (the row's true digest, see :func:`row_digest`) and
    ``claimed`` (the digest to check, the same unless the row was changed since).
    In a subtree, leaves stand by doc_id and digest; every eight neighbours are hashed
    together until one is left, its subroot. Subroots, ordered by tree, are joined to the
    root in the same way. Null is a tree of its own and comes first, and so do null ids.

    Returns per row ``doc_id``, ``leaf`` (its digest), ``subroot``, ``root``,
    ``proof_sha256`` (over the siblings' digests from the leaf to the root) and
    ``folded_root``, which equals the root if, and only if, the claimed digest is
    true. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    rows = space.save(rows.select("tree", "doc_id", "digest", "claimed"), "leaves")
    leaves = with_places(rows, "tree", ["doc_id", "digest"], space, "leaf-places")
    steps, subroots = _climb(leaves, space, "rows")
    forest = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    forest = space.save(with_places(space.save(forest, "subroots"), "tree", ["name"], space, "subroot-places"), "forest")
    upper, root = _climb(forest, space, "forest")
    start = root.select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("proof"))
    above = space.save(_descend(upper, start, last=False), "forest-proofs").withColumnRenamed("tree", "_all")
    named = forest.drop("tree").join(above, "place")
    # The subroot is handed down in front of the root.
    proof = F.concat(F.regexp_replace("proof", "[^ ]+$", ""), F.col("digest"), F.lit(" "), F.regexp_extract("proof", "[^ ]+$", 0))
    tops = space.save(named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), proof.alias("proof")), "tops")
    return _descend(steps, tops, last=True)
