"""Long word sequences that occur more than once, found by recompression.

Texts are rewritten in rounds. Each round names pairs of neighbouring symbols;
which pairs are joined depends on the two symbols alone, so equal stretches of
text get equal symbols inside, wherever they stand. A long repeat therefore
shows as a shared symbol that stands for many words. Only windows made of shared
symbols are then compared exactly.

Names are hashes of what they stand for. That makes them the same in all tasks
without a lookup table, and a round needs no exchange between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopflow.llm.words import chunks, hash_runs, hash_words, mix, signed

ROUNDS = 6
FAR = 1 << 40


@dataclass
class Level:
    """Symbols of one round, and the windows that are judged by them.

    Window i is judged by the symbols k with ``first[k] <= i <= last[k]``.
    """

    symbols: np.ndarray
    first: np.ndarray
    last: np.ndarray
    windows: np.ndarray


def _counts(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """How many of the ranges hold each position."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1))[:size]


def recompress(words: np.ndarray, at: np.ndarray, window: int) -> Iterator[Level]:
    """Name joined words in rounds, then assign each window to the highest round that has a symbol for it.

    A symbol's reach is the range of words that decide that it comes about. If
    the reach lies inside a window, the symbol is in every copy of that window.
    """
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(len(words))
    symbols, low, high, owner = words, place, place + 1, text
    rounds = [(symbols, low, high)]
    for number in range(ROUNDS):
        left = (mix(symbols + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        same = owner[1:] == owner[:-1]
        joined = np.append(left[:-1] & ~left[1:] & same, False)
        taken = np.insert(joined[:-1], 0, False)
        after = np.append(np.where(same, high[1:], FAR), FAR)
        before = np.insert(np.where(same, low[:-1], -FAR), 0, -FAR)
        high = np.where(left, np.maximum(high, after), high)  # a pair's second symbol, or what kept it from joining
        low = np.where(left | taken, low, np.minimum(low, before))
        pairs = mix(symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[1:])
        symbols = np.where(joined, np.append(pairs, np.uint64(0)), symbols)[~taken]
        low, high, owner = low[~taken], high[~taken], owner[~taken]
        rounds.append((symbols, low, high))

    waiting = place + window <= np.repeat(at[1:], np.diff(at))
    for symbols, low, high in reversed(rounds):
        near = high - low <= window
        symbols, first, last = symbols[near], np.maximum(high[near] - window, 0), low[near]
        before = np.concatenate([[0], np.cumsum(waiting)])
        useful = before[last + 1] > before[first]
        symbols, first, last = symbols[useful], first[useful], last[useful]
        judged = waiting & (_counts(first, last, len(words)) > 0)
        waiting = waiting & ~judged
        yield Level(symbols, first, last, judged)


def _offers(keys: np.ndarray, values: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """What other tasks must know of one batch's hashes to find those that occur more than once.

    Hashes that repeat within the batch are settled: one row names the hash to
    the other tasks and one row per text lists its values. So a passage that
    very many texts share costs a row per batch, not per text.
    """
    order = np.argsort(keys, kind="stable")
    keys, values, rows = keys[order], values[order], rows[order]
    new = np.insert(keys[1:] != keys[:-1], 0, True)[: len(keys)]
    single = new & np.append(new[1:], True)[: len(keys)]
    known = new & ~single
    by_row = np.argsort(rows[~single], kind="stable")
    settled, owners = values[~single][by_row], rows[~single][by_row]
    starts = np.flatnonzero(np.insert(owners[1:] != owners[:-1], 0, True)[: len(owners)])
    lists = [settled[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(owners)], strict=True)]
    none = [None] * int(known.sum())
    columns = [
        pa.concat_arrays([pa.array(signed(keys[single])), pa.array(signed(keys[known])), pa.array(signed(mix(owners[starts].view(np.uint64))))]),
        pa.concat_arrays([pa.array(rows[single]), pa.array(none, pa.int64()), pa.array(owners[starts])]),
        pa.concat_arrays([pa.array(values[single]), pa.array(none, pa.int64()), pa.array([None] * len(lists), pa.int64())]),
        pa.array([None] * int(single.sum()) + none + lists, pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["key", "row", "value", "settled"])


def _repeated(offers: DataFrame) -> DataFrame:
    """Per text, the values whose hashes occur more than once in the corpus."""
    counted = offers.selectExpr("*", "count(*) over (partition by key) as times")
    found = counted.where("row is not null and (settled is not null or times > 1)")
    return found.groupBy("row").agg(F.collect_list("value").alias("ones"), F.collect_list("settled").alias("lists"))


def _values(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All values found for a chunk's texts, and the index of each value's text."""
    ones, lists = chunk.column("ones"), chunk.column("lists")
    packed = lists.flatten().to_pylist()
    counts, sizes = (c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for c in (ones, lists))
    values = np.concatenate([ones.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.frombuffer(b"".join(packed), np.int64)])
    every = np.arange(chunk.num_rows)
    return values, np.concatenate([np.repeat(every, counts), np.repeat(np.repeat(every, sizes), [len(x) // 8 for x in packed])]).astype(np.int64)


def _name_symbols(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for chunk in chunks(batch):
                words, at = hash_words(chunk.column("text"))
                keys = chunk.column("row").to_numpy()
                for level in recompress(words, at, window):
                    symbols.append(level.symbols)
                    rows.append(keys[np.searchsorted(at, level.last, "right") - 1])
            symbol = np.concatenate(symbols)
            yield _offers(symbol, signed(symbol), np.concatenate(rows))

    return run


def _compare_windows(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for chunk in chunks(batch):
                words, at = hash_words(chunk.column("text"))
                shared = np.unique(_values(chunk)[0].view(np.uint64))
                maybe = np.zeros(len(words), bool)
                for level in recompress(words, at, window):
                    alone = ~np.isin(level.symbols, shared)
                    maybe |= level.windows & (_counts(level.first[alone], level.last[alone], len(words)) == 0)
                found = np.flatnonzero(maybe)
                text = np.searchsorted(at, found, "right") - 1
                hashes.append(hash_runs(words, window)[found])
                starts.append(found - at[text])
                rows.append(chunk.column("row").to_numpy()[text])
            yield _offers(np.concatenate(hashes), np.concatenate(starts), np.concatenate(rows))

    return run


def _remove(window: int, names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for b in batches for c in chunks(b)):
            starts, owners = _values(chunk)
            order = np.argsort(owners, kind="stable")
            starts = starts[order]
            bounds = np.searchsorted(owners[order], np.arange(chunk.num_rows + 1))
            texts, totals, removed = [], [], []
            for i, text in enumerate(chunk.column("text").to_pylist()):
                words = (text or "").encode().split()  # of bytes: at the six ASCII white-space characters
                totals.append(len(words))
                own = starts[bounds[i] : bounds[i + 1]]
                if len(own):
                    keep = _counts(own, own + window - 1, len(words)) == 0
                    words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                texts.append(b" ".join(words).decode())
                removed.append(totals[-1] - len(words))
            new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else chunk.column(n) for n in names], names=names)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove all words of passages of ``window`` or more words that occur more than once.

    ``docs`` needs ``text``. Words end at ASCII white space and are compared
    unchanged. A word goes when one of the windows that hold it starts at
    another place too, in any text or the same one; every copy is removed.

    Returns all columns, with the remaining words joined by single spaces in
    ``text``, and the long columns ``n_words`` (before) and ``n_removed``, which
    replace any of these names. Null, empty and short texts keep their words.
    Repeated rows are copies of each other like any other texts.

    The texts are shuffled once; the three passes over them read that shuffle.
    """
    docs = docs.drop("n_words", "n_removed", "row", "ones", "lists").withColumn("text", F.col("text").cast("string"))
    fields = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    dealt = docs.withColumn("row", F.xxhash64(*[F.col(c) for c in docs.columns if c in ("doc_id", "text")])).repartition("row")
    offer = "key long, row long, value long, settled binary"
    shared = _repeated(dealt.mapInArrow(_name_symbols(window), offer))
    passages = _repeated(dealt.join(shared, "row", "left").mapInArrow(_compare_windows(window), offer))
    return dealt.join(passages, "row", "left").mapInArrow(_remove(window, fields.names), fields)
