"""Near copies: documents whose word shingles overlap by a given share (Jaccard similarity).

A join on prefix n-grams. Each document's shingles are sorted by how common
they are in the corpus, rarest first. Two documents that are similar enough
must share a shingle within their short prefixes, so only prefixes are joined;
length, positional and suffix filters then discard most pairs before the whole
texts are compared, once per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import components
from shopflow.llm.words import chunks, hash_runs, hash_words, mix, signed
from shopflow.llm.workspace import Workspace

BUCKET_BITS = 18  # of the table of shingle frequencies: 1 MB at any corpus size
PARTS = 128  # parts of the shingle space whose counts bound an overlap


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    words, at = hash_words(texts, lower=True)
    runs = hash_runs(words, n)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        else:
            yield mix(hash_runs(words[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64)


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def _profiles(n: int):
    """Per document its set's size, key and counts by part; per task one table of shingle frequencies."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.uint32)
        for chunk in (c for b in batches for c in chunks(b)):
            sizes, keys, parts = [], [], []
            for s in shingle_sets(chunk.column("text"), n):
                sizes.append(len(s))
                keys.append(_set_key(s) if len(s) else None)
                parts.append(np.bincount(s & np.uint64(PARTS - 1), minlength=PARTS))
                np.add.at(counts, s >> np.uint64(64 - BUCKET_BITS), 1)
            lists = pa.ListArray.from_arrays(
                np.arange(0, len(sizes) * PARTS + 1, PARTS, np.int32), np.concatenate(parts).astype(np.int32)
            )
            yield _batch(chunk.column("doc_id"), sizes, pa.array(keys, pa.binary()), lists, [None] * len(sizes))
        empty = pa.array([None], pa.list_(pa.int32()))
        yield _batch(pa.array([None], pa.int64()), [0], pa.array([None], pa.binary()), empty, [counts.tobytes()])

    return run


def _batch(ids, sizes, keys, parts, tables) -> pa.RecordBatch:
    columns = [ids, pa.array(sizes, pa.int64()), keys, parts, pa.array(tables, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "parts", "frequencies"])


def _add_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BUCKET_BITS, np.uint64)
    for batch in batches:
        for table in batch.column(0):
            total += np.frombuffer(table.as_buffer(), np.uint32 if len(table.as_buffer()) == 4 << BUCKET_BITS else np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["frequencies"])


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """Corpus frequency by bucket of shingles: eight partial tables of fixed size reach the driver."""
    tables = profiles.where("frequencies is not null").select("frequencies").repartition(8)
    sums = tables.mapInArrow(_add_tables, "frequencies binary").collect()
    return np.sum([np.frombuffer(row[0], np.uint64) for row in sums], axis=0, dtype=np.uint64)


def _prefixes(n: int, percent: int, frequencies: np.ndarray):
    """Each document's rarest shingles, as many as a similar document can't all miss.

    Copies with the same set are left out within a task. The order needs to be
    the same everywhere, not exact, so bucket frequencies do.
    """
    common = 8 * float(frequencies.mean()) + 1000

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for chunk in (c for b in batches for c in chunks(b)):
            out: list[tuple] = []
            for doc, s in zip(chunk.column("doc_id").to_pylist(), shingle_sets(chunk.column("text"), n), strict=True):
                if doc is None or not len(s) or (key := _set_key(s)) in seen:
                    continue
                seen.add(key)
                f = frequencies[s >> np.uint64(64 - BUCKET_BITS)]
                top = np.lexsort((s, f))[: len(s) - (percent * len(s) + 99) // 100 + 1]
                out.append((s[top], f[top] > common, doc, len(s)))
            if out:
                lengths = [len(x[0]) for x in out]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signed(np.concatenate([x[0] for x in out]))),
                        pa.array(np.concatenate([x[1] for x in out])),
                        pa.array(np.repeat([x[2] for x in out], lengths)),
                        pa.array(np.repeat([x[3] for x in out], lengths).astype(np.int32)),
                        pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                    ],
                    names=["token", "common", "doc_id", "size", "pos"],
                )

    return run


def _similar(n: int, percent: int):
    """The pairs of texts whose shingle sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for b in batches for c in chunks(b, "text_a")):
            keep = []
            sets = zip(shingle_sets(chunk.column("text_a"), n), shingle_sets(chunk.column("text_b"), n), strict=True)
            for a, b in sets:
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield chunk.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _possible(both: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents with a common prefix shingle, after the length and positional filters.

    ``both`` has the two documents' ids, set sizes and the shingle's places:
    ``doc_id``, ``size``, ``pos`` and ``other``, ``other_size``, ``other_pos``.
    """
    total, small = F.expr("size + other_size"), F.least("size", "other_size")
    overlap = F.least("pos", "other_pos") + F.least(F.expr("size - pos"), F.expr("other_size - other_pos"))
    both = both.where(100 * small >= percent * F.greatest("size", "other_size")).where((100 + percent) * overlap >= percent * total)
    return both.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def _links(pairs: DataFrame, nodes: DataFrame, parts: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs that are similar, after the suffix filter and the comparison of whole texts.

    Documents with equal sets are replaced by the first of them. The suffix
    filter adds up, over parts of the shingle space, the smaller of the two
    counts: no overlap can be larger.
    """
    for x in "ab":
        pairs = pairs.join(nodes.select(F.col("doc_id").alias(x), F.col("rep").alias(f"rep_{x}")), x)
    pairs = pairs.where("rep_a <> rep_b").select(F.least("rep_a", "rep_b").alias("a"), F.greatest("rep_a", "rep_b").alias("b")).distinct()
    for x in "ab":
        pairs = pairs.join(parts.select(F.col("rep").alias(x), F.col("parts").alias(f"parts_{x}")), x)
    most = F.expr("aggregate(zip_with(parts_a, parts_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x)")
    total = F.expr("aggregate(parts_a, 0, (s, x) -> s + x) + aggregate(parts_b, 0, (s, x) -> s + x)")
    pairs = pairs.where((100 + percent) * most >= percent * total).select("a", "b").distinct()
    for x in "ab":
        pairs = pairs.join(docs.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")), x)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_similar(n, percent), "a long, b long")


def _close_groups(links: DataFrame) -> DataFrame:
    """Label each linked document with the smallest one at most two links away.

    Equal labels mean connected documents; that is enough to skip comparisons.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label"))
    far = both.join(near.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("far"))
    return near.join(far, "a").select(F.col("a").alias("rep"), F.least("label", "far").alias("component"))


def _mixed(tokens: DataFrame, reps: DataFrame, links: DataFrame) -> DataFrame:
    """The holders of shingles that several groups of linked documents share, with their group and a head per shingle."""
    groups = reps.join(_close_groups(links), "rep", "left").groupBy("doc_id")
    groups = groups.agg(F.min(F.coalesce("component", "rep")).alias("component"))
    holders = Window.partitionBy("token")
    head = F.min(F.struct(F.xxhash64("doc_id", "token"), F.col("doc_id").alias("id"), "size", "pos", "component"))
    low, high = F.min("component").over(holders).alias("low"), F.max("component").over(holders).alias("high")
    found = tokens.join(groups, "doc_id").select("*", head.over(holders).alias("head"), low, high)
    return found.where("low <> high").drop("low", "high")


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near copies.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are compared with A-Z in lower case. Two documents are linked when
    their sets of distinct ``n``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest doc_id reachable over links, its
    own included. Null, empty and blank texts have no shingles and no links.
    A row without a doc_id is linked with nothing and has a null component;
    rows that share a doc_id are one document, linked through either text.

    Documents with equal sets are one node of the graph. First each prefix
    shingle's holders are compared with one of them, which joins groups of
    copies with a number of comparisons that grows with the group, not with its
    square. Then only pairs that are still in different components are compared.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, set_key binary, parts array<int>, frequencies binary"
    profiles = space.save(docs.mapInArrow(_profiles(n), schema), "profiles")
    frequencies = _frequencies(profiles)
    profiles = profiles.where("frequencies is null").drop("frequencies")

    first = profiles.where("set_key is not null and doc_id is not null").groupBy("set_key")
    sets = space.save(first.agg(F.min("doc_id").alias("rep"), F.first("parts").alias("parts")), "sets")
    nodes = profiles.join(sets.select("set_key", "rep"), "set_key", "left").select("doc_id", "n_shingles", "rep")
    nodes = space.save(nodes, "nodes")

    found = docs.mapInArrow(
        _prefixes(n, percent, frequencies), "token long, common boolean, doc_id long, size int, pos int"
    )
    # Per shingle one of its holders, the head: where the shingle comes first, fewest rarer ones, such as those of
    # edits, stand before it. So the text that the others were copied from tends to be the head of its group.
    spread = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(4096))).otherwise(F.lit(-1))
    group = Window.partitionBy("token", "spread")
    head = F.min(F.struct("pos", F.xxhash64("doc_id", F.expr("pmod(token, 4)")), F.col("doc_id").alias("id"), "size"))
    shared = found.withColumn("spread", spread).select(
        "*", head.over(group).alias("head"), F.min("doc_id").over(group).alias("low"), F.max("doc_id").over(group).alias("high")
    )
    shared = shared.where("common or low <> high").selectExpr(
        "token", "doc_id", "size", "pos", "head.id as other", "head.size as other_size", "head.pos as other_pos"
    )
    shared = space.save(shared, "shared")
    reps = space.save(nodes.where("rep is not null and doc_id is not null").select("doc_id", "rep").distinct(), "reps")
    parts = sets.select("rep", "parts")
    pairs = space.save(_possible(shared.where("doc_id <> other"), percent), "pairs")
    near = space.save(_links(pairs, reps, parts, docs, n, percent), "near")
    repeated = reps.select(F.min("rep").over(Window.partitionBy("doc_id")).alias("a"), F.col("rep").alias("b"))
    near = near.union(repeated.where("a <> b"))

    # Shingles that still hold several groups get another head each, now any holder: a document of a large group
    # meets as many members as it has such shingles, so few documents are left for the comparison of all pairs.
    left = space.save(_mixed(shared.select("token", "doc_id", "size", "pos"), reps, near), "mixed")
    meet = left.where("component <> head.component").selectExpr(
        "doc_id", "size", "pos", "head.id as other", "head.size as other_size", "head.pos as other_pos"
    )
    more = space.save(_links(space.save(_possible(meet, percent), "more-pairs"), reps, parts, docs, n, percent), "more")
    near = near.union(more)
    left = space.save(_mixed(left.select("token", "doc_id", "size", "pos"), reps, near), "left")
    other = left.selectExpr("token", "doc_id as other", "size as other_size", "pos as other_pos", "component as other_component")
    pairs = space.save(_possible(left.join(other, "token").where("component < other_component"), percent), "late-pairs")
    late = space.save(_links(pairs, reps, parts, docs, n, percent), "late")
    final = components(late.union(near), space).withColumnRenamed("node", "rep")
    final = space.save(final, "final")
    space.drop("shared", "pairs", "near", "mixed", "more-pairs", "more", "left", "late-pairs", "late", "reps", "profiles", "sets")

    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id")).alias("component_id")
    return nodes.join(final, "rep", "left").select("doc_id", "n_shingles", own)
