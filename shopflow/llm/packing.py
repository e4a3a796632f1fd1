"""Pack tokenized documents into training sequences of a fixed length.

Sum-of-squares packing: among all open sequences and a new one, a document goes
where the squares of the numbers of open sequences per remaining gap add up to
the least. That keeps gaps of all sizes at hand, so later documents find one
that they fill exactly.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from array import array
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopflow.llm.words import chunks
from shopflow.llm.workspace import Workspace

GROUP = 100_000  # pieces that one task packs
KNOWN_BYTES = 250_000_000  # memory for words whose tokens are known
#: How byte-level BPE cuts texts into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT_WHITE_SPACE = re.compile(r"\s (?=\s|$)")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level BPE files: itself if printable, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_byte_bpe(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE tokenizer file whose ids number the merges in order."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters, ids = _byte_letters(), model["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    joined = set(merged)
    if merged != sorted(merged):
        raise ValueError(f"{path}: the token ids don't follow the order of the merges")
    ranks = {bytes(letters[c] for c in t): i for t, i in ids.items() if len(t) == 1 or i in joined}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class WordTokens:
    """Token ids of texts, from a byte-level BPE tokenizer file, remembering the ids of each word.

    Such tokenizers never join a space with what stands before it, so a text can be
    cut before its spaces, except within longer white space.
    """

    def __init__(self, path: str):
        self.tokenizer = load_byte_bpe(path)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_ordinary(text)).tobytes()

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        parts = [[t] if _SPLIT_WHITE_SPACE.search(t) else t.split(" ") for t in texts]
        for word in set().union(*(p[1:] for p in parts)) - self.known.keys():
            self.known[word] = ids = self._encode(" " + word)
            self.held += 200 + 2 * len(word) + len(ids)
        for p in parts:
            yield self._encode(p[0]) + b"".join(map(self.known.__getitem__, p[1:]))


def _tokens(path: str) -> WordTokens:
    """The tokenizer of this worker process, with the words that its earlier tasks met.

    This code travels with each task, so its own globals are new every time; the
    table of loaded modules is not.
    """
    kept = sys.modules.setdefault("_word_tokens", ModuleType("_word_tokens"))
    if not hasattr(kept, "by_path"):
        kept.by_path = {}
    if path not in kept.by_path:
        kept.by_path[path] = WordTokens(path)
    return kept.by_path[path]


def _cut(path: str, length: int, end_id: int, with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(path)
        end = np.array([end_id], "<u4").tobytes()
        for chunk in (c for b in batches for c in chunks(b)):
            rows = []
            texts = [t or "" for t in chunk.column("text").to_pylist()]
            for doc, ids in zip(chunk.column("doc_id").to_pylist(), tokens(texts), strict=True):
                ids += end
                stop = (len(ids) // 4 - 1) % length + 1  # only the first piece may be shorter
                start = piece = 0
                while start < len(ids) // 4:
                    own = ids[4 * start : 4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(own), own if with_ids else None))
                    start, stop, piece = stop, stop + length, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return run


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, close each with ``end_id`` and cut those over ``length`` tokens.

    All pieces but a document's first are ``length`` tokens long. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and ``ids`` (those bytes, null unless ``with_ids``). Null and empty
    texts give one piece with the closing token. ``tokenizer`` is the path of a
    byte-level BPE file that all executors can read.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_cut(tokenizer, length, end_id, with_ids), fields)


def best_places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece, in the order given."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # of open sequences by gap; full and empty ones don't count
    places, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        change = 1 - 2 * count[size:]  # a sequence leaves its gap ...
        change[1:] += 1 + 2 * count[1 : capacity - size + 1]  # ... and joins the smaller one, unless it is full
        change[count[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = 1 + 2 * count[capacity - size] if size < capacity else 0  # a new sequence
        gap = size + int(change.argmin())
        if gap == capacity:
            place, opened = opened, opened + 1
        else:
            place = open_by_gap[gap].pop()
            count[gap] -= 1
        places[i], offsets[i] = place, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(place)
            count[gap - size] += 1
    return places, offsets


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Place all pieces of all documents into sequences of at most ``length`` tokens.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the piece's place in its sequence. Offsets start at 0 and leave
    no gap. Pieces are dealt at random to groups of a fixed mean size and packed
    per group, longest first, so the work is spread at any corpus size and each
    group leaves a few sequences that are not full.
    """
    space = Workspace(docs.sparkSession, "packing")
    pieces = space.save(token_pieces(docs, tokenizer, length, end_id, with_ids), "pieces")
    groups = pieces.count() // GROUP + 1
    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "length"), F.lit(groups)).alias("group")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        places, offsets = best_places(group["length"].to_numpy(), length)
        group["sequence_id"], group["offset"] = places * groups + group["group"], offsets
        return group.drop(columns="group")

    fields = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.select("*", key).groupBy("group").applyInPandas(place, fields)
