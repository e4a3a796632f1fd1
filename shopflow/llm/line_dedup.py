"""Repeated lines: each line that several documents share stays in one of them only.

The hashes of all shared lines are indexed by a minimal perfect hash, sharded
over the cluster: a key's number in its shard points into plain arrays of
fingerprints, document counts and keepers. Documents probe those arrays with
hashes; the lines themselves are never joined or shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopflow.llm.words import chunks, mix
from shopflow.llm.workspace import Workspace

BLANK = b" \t\n\x0b\x0c\r"
SHARD_KEYS = 50_000  # keys in a shard of the index
SHARD_PROBES = 500_000  # probes that one task answers


def line_key(line: str, least: int = 10) -> bytes | None:
    """128 bits that name a line, whatever its A-Z case and outer white space; None if it is shorter than ``least``."""
    key = line.encode().strip(BLANK).lower()
    if len(key) < 4 * least and len(key.decode()) < least:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class PerfectHash:
    """Numbers n distinct 128-bit keys, given as two halves, 0 to n-1.

    Each level is a bit table. A key that is alone at its place there takes that
    place; the others move on to the next level. A key's number is the count of
    taken places before its own.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.before = np.concatenate([[0], np.cumsum([int(t.sum()) for t in tables])])
        self.ranks = [np.cumsum(t) - 1 for t in tables]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(mix(keys[0] + np.uint64(level)) + keys[1]) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        tables: list[np.ndarray] = []
        while size := 2 * keys.shape[1]:
            places = cls._places(keys, len(tables), size)
            alone = np.bincount(places, minlength=size) == 1
            tables.append(alone)
            keys = keys[:, ~alone[places]]
        return cls(tables)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``; a key that was not indexed gets any number or -1."""
        out = np.full(keys.shape[1], -1, np.int64)
        rest = np.arange(keys.shape[1])
        for level, table in enumerate(self.tables):
            places = self._places(keys[:, rest], level, len(table))
            found = table[places]
            out[rest[found]] = self.before[level] + self.ranks[level][places[found]]
            rest = rest[~found]
        return out

    def dump(self) -> list[bytes]:
        return [len(t).to_bytes(8, "little") + np.packbits(t).tobytes() for t in self.tables]

    @classmethod
    def load(cls, parts: Iterable[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(p[8:], np.uint8), count=int.from_bytes(p[:8], "little")).astype(bool) for p in parts])


def _keys(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for b in batches for c in chunks(b)):
            docs, keys = [], []
            for doc, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist(), strict=True):
                if doc is not None and text:
                    own = {k for k in (line_key(x, least) for x in set(text.split("\n"))) if k}
                    docs.append((doc, len(own)))
                    keys.extend(own)
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            ids = np.repeat([d for d, _ in docs], [n for _, n in docs]).astype(np.int64)
            columns = [pa.array(ids), pa.array(np.ascontiguousarray(halves[:, 0])), pa.array(np.ascontiguousarray(halves[:, 1]))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "print"])

    return run


def _halves(lines: pd.DataFrame) -> np.ndarray:
    return np.stack([lines[c].to_numpy().view(np.uint64) for c in ("key", "print")])


def _build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    keys = _halves(shard)
    index = PerfectHash.build(keys)
    order = np.argsort(index(keys))
    arrays = {c: shard[c].to_numpy()[order].tobytes() for c in ("print", "documents", "keeper")}
    return pd.DataFrame([{"shard": shard["shard"].iloc[0], "levels": index.dump(), **arrays}])


def _probe(probes: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The probes whose line is kept in another document."""
    if probes.empty or shard.empty:
        return pd.DataFrame({"doc_id": pd.Series(dtype="int64"), "print": pd.Series(dtype="int64")})
    row = shard.iloc[0]
    at = PerfectHash.load(row["levels"])(_halves(probes))
    prints, documents, keepers = (np.frombuffer(row[c], np.int64) for c in ("print", "documents", "keeper"))
    known = (at >= 0) & (prints[at] == probes["print"].to_numpy()) & (documents[at] > 1)
    return probes.loc[known & (keepers[at] != probes["doc_id"].to_numpy()), ["doc_id", "print"]]


def _drop_lines(least: int, names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for b in batches for c in chunks(b)):
            texts, before, dropped = [], [], []
            for text, gone in zip(chunk.column("text").to_pylist(), chunk.column("gone").to_pylist(), strict=True):
                lines = (text or "").split("\n")
                before.append(len(lines))
                if gone:
                    marks = {int(x) for x in gone}
                    keys = (line_key(x, least) for x in lines)
                    lines = [x for x, k in zip(lines, keys, strict=True) if not k or int.from_bytes(k[8:], "little", signed=True) not in marks]
                texts.append("\n".join(lines))
                dropped.append(before[-1] - len(lines))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else chunk.column(n) for n in names], names=names)

    return run


def drop_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Keep each line that several documents share only in the one with the smallest doc_id.

    ``docs`` needs ``doc_id`` and ``text``. Lines end at line feeds. Two lines
    are the same when they differ only in outer white space and A-Z case. Lines
    of fewer than ``least`` characters always stay, and so do repeats within
    the document that keeps the line.

    Returns all columns, with the lines dropped from ``text``, and the long
    columns ``n_lines`` (before dropping) and ``n_dropped``, which replace any of
    these names. Null text counts as one empty line. Rows without a doc_id keep
    all lines and don't count as documents; rows that share a doc_id are one
    document.
    """
    space = Workspace(docs.sparkSession, "line-dedup")
    docs = docs.drop("n_lines", "n_dropped", "gone")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = space.save(texts.mapInArrow(_keys(least), "doc_id long, key long, print long"), "keys")

    counts = keys.groupBy("key", "print").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.count("*").alias("documents")
    )
    shared = space.save(counts.where("keeper <> last").drop("last"), "shared")
    shards = shared.count() // SHARD_KEYS + 1
    number = F.pmod(F.shiftright("key", 20), F.lit(shards)).alias("shard")
    arrays = "shard long, levels array<binary>, print binary, documents binary, keeper binary"
    # All lines probe the index, also those of one document only: their number says how many tasks answer for a shard.
    loads = keys.groupBy(number).agg((F.count("*") / SHARD_PROBES + 1).cast("int").alias("tasks"))
    index = shared.select("*", number).groupBy("shard").applyInPandas(_build_shard, arrays)
    index = space.save(index.join(F.broadcast(loads), "shard"), "index")

    probes = keys.select("*", number).join(index.select("shard", "tasks"), "shard")
    probes = probes.withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int")).drop("tasks")
    copies = index.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    answers = probes.groupBy("shard", "task").cogroup(copies.groupBy("shard", "task")).applyInPandas(_probe, "doc_id long, print long")
    gone = space.save(answers.groupBy("doc_id").agg(F.collect_list("print").alias("gone")), "gone")
    space.drop("keys", "shared", "index")

    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    fields = StructType([*docs.schema, *counts])
    return docs.join(gone, "doc_id", "left").mapInArrow(_drop_lines(least, fields.names), fields)
