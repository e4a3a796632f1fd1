"""Byte strings of a given length that occur more than once, by prefix-free parsing.

A rolling look at eight bytes finds trigger places that depend on the text alone. They
cut every text into phrases; a phrase ends with the trigger that starts the next one, so
no phrase is the start of another. The distinct phrases are a text's dictionary, and its
sequence of phrases is its parse.

Windows that start in one phrase form a stretch, and all hold the text after the phrase,
its context. Spark first compares the stretches of the whole corpus by context. That
settles most windows: a context that occurs once has unique windows, and one that always
stands in the same stretch has repeated ones. What is left are the edges of repeated
passages, each distinct stretch in one task. Every task puts its edges in text order: a
suffix array of the dictionary and one of the parse together give the order of all
suffixes, in which equal windows are neighbours. One key for each distinct window then
goes to the other tasks.

Keys have 64 bits and are compared within buckets chosen by further bits. The number of
buckets grows with the corpus, so that each holds a bounded number of keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shopflow.llm.words import chunks, mix, text_bytes

TRIGGER = 8  # bytes
PHRASE = 32  # mean length
PART_BYTES = 8 << 20  # of text that a task holds at once
BUCKET_KEYS = 1 << 20
OFFERS = "part long, bucket long, keys binary, contexts binary, many binary"
FOUND = "part long, kind int, keys binary"
REPEATED, OPEN, WINDOWS = 0, 1, 2  # kinds of keys: stretches that occur again, stretches to compare, repeated windows
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BYTES = [mix(np.arange(256, dtype=np.uint64) + np.uint64(k)) for k in (1, 1000)]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Spans:
    """Hashes of any spans of a text, from sums over its starts."""

    def __init__(self, raw: np.ndarray):
        self.size = 1 << max(20, len(raw).bit_length())
        self.sums = []
        for base, values in zip(_BASES, _BYTES, strict=True):
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(values[raw] * _powers(base, self.size)[: len(raw)], out=sums[1:])
            self.sums.append(sums)

    def keys(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of each span."""
        back = [_powers(pow(b, -1, 1 << 64), self.size)[start] for b in _BASES]
        one, two = (mix((s[end] - s[start]) * p) for s, p in zip(self.sums, back, strict=True))
        return one, two


def grams(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number, zeros after the end."""
    padded = np.zeros(len(raw) + TRIGGER, np.uint8)
    padded[: len(raw)] = raw
    return np.ndarray((len(raw),), "<u8", padded, strides=(1,))


def phrase_starts(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases start in texts laid end to end, and which of them start with a trigger."""
    hit = ((grams(raw) * np.uint64(_BASES[0])) >> np.uint64(40)) % np.uint64(PHRASE) == 0
    for k in range(1, TRIGGER):  # a trigger lies within one text
        late = at[1:] - k
        hit[late[late >= at[:-1]]] = False
    trigger = np.flatnonzero(hit)
    starts = np.union1d(trigger, at[:-1][np.diff(at) > 0])
    return starts, hit[starts]


@dataclass
class Stretches:
    """Some texts laid end to end, and the stretches of their windows."""

    raw: np.ndarray
    at: np.ndarray
    spans: Spans
    first: np.ndarray  # start of each stretch's first window
    last: np.ndarray  # start of its last window
    keys: np.ndarray
    contexts: np.ndarray
    fits: np.ndarray  # where a window fits into its text


def covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Which places lie in one of the ranges, ends included."""
    change = np.bincount(first, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def stretches(texts: pa.Array, window: int) -> Stretches:
    """Stretches end at a trigger; their context is the third of a window from there on."""
    raw, at = text_bytes(texts)
    spans, context = Spans(raw), window // 3
    starts, trigger = phrase_starts(raw, at)
    before, next_ = starts[:-1][trigger[1:]], starts[1:][trigger[1:]]
    ends = at[np.searchsorted(at, next_, "right")]
    first = np.maximum(before, next_ - (window - context))
    first = np.maximum(first, at[np.searchsorted(at, next_, "right") - 1])
    some = (first + window <= ends) & (first < next_)
    first, next_, ends = first[some], next_[some], ends[some]
    last = np.minimum(next_ - 1, ends - window)
    long = np.diff(at) >= window
    fits = covered(at[:-1][long], at[1:][long] - window, len(raw))
    return Stretches(raw, at, spans, first, last, spans.keys(first, last + window)[0], spans.keys(next_, next_ + context)[1], fits)


def judge(s: Stretches, repeated: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places start a window known to be repeated, and which one that must be compared.

    Windows without a trigger near enough belong to no stretch and are always compared.
    """

    def of(some: np.ndarray) -> np.ndarray:
        return covered(s.first[some], s.last[some], len(s.raw))

    return of(np.isin(s.keys, repeated)), s.fits & (of(np.isin(s.keys, open_)) | ~of(np.ones(len(s.keys), bool)))


def suffix_ranks(values: np.ndarray, ends: np.ndarray, span: int, depth: int) -> np.ndarray:
    """Ranks from 1 of all suffixes by their first ``depth`` places, by prefix doubling.

    ``values`` order the suffixes by their first ``span`` places; a suffix stops at its end.
    A rank is one more than the number of smaller suffixes, so that in each round only
    suffixes that still share theirs are sorted again.
    """
    size = np.uint64(len(values) + 1)
    ranks = np.zeros(len(values), np.uint64)
    tied, keys = np.arange(len(values)), values
    while len(tied):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        old = ranks[tied]
        at = np.arange(len(tied))
        head = np.insert(old[1:] != old[:-1], 0, True)
        new = head | np.insert(keys[1:] != keys[:-1], 0, True)
        shift = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(head, at, 0))
        ranks[tied] = old + shift.astype(np.uint64)
        if span >= depth:
            break
        tied = tied[~new | ~np.append(new[1:], True)]
        then = tied + span
        keys = ranks[tied] * size + np.where(then < ends[tied], ranks[np.minimum(then, len(ranks) - 1)] + np.uint64(1), np.uint64(0))
        span *= 2
    return ranks + np.uint64(1)


def text_order(raw: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """All places of some texts, ordered by the text from there on (its first ``depth`` bytes at least)."""
    starts, _ = phrase_starts(raw, at)
    ends = at[np.searchsorted(at, starts, "right")]
    after = np.minimum(np.append(starts[1:], len(raw)), ends)
    stops = np.minimum(after + TRIGGER, ends)
    _, one, phrase = np.unique(Spans(raw).keys(starts, stops)[0], return_index=True, return_inverse=True)

    # The dictionary: distinct phrases end to end, and the ranks of all their suffixes.
    sizes = (stops - starts)[one]
    heads = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(heads - starts[one], sizes)
    phrase_ends = np.repeat(heads + sizes, sizes)
    text = raw[places]
    left = phrase_ends - np.arange(len(text))
    cut = np.uint64(8) * np.maximum(TRIGGER - left, 0).astype(np.uint64)
    first = grams(text).byteswap() >> cut << cut
    ranks = suffix_ranks(first, phrase_ends, TRIGGER, depth)

    # The parse: each text's phrases by rank, and the ranks of what follows from each phrase on.
    bounds = np.searchsorted(starts, ends)
    follow = np.append(suffix_ranks(ranks[heads][phrase], bounds, 1, depth), np.uint64(0))
    number = np.repeat(np.arange(len(starts)), after - starts)
    own = ranks[heads[phrase][number] + np.arange(len(raw)) - starts[number]]
    next_ = np.where(number + 1 < bounds[number], follow[number + 1], np.uint64(0))
    return np.argsort(own * np.uint64(len(follow) + 1) + next_, kind="stable")


def distinct_windows(raw: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """One place for each distinct window of some texts, and whether the window occurs again."""
    order = text_order(raw, at, window)
    order = order[order + window <= at[np.searchsorted(at, order, "right")]]
    eights = grams(raw)
    same = np.arange(1, len(order))  # those that still equal the one before
    for k in [window - TRIGGER, *range(0, window - TRIGGER, TRIGGER)]:
        same = same[eights[order[same] + k] == eights[order[same - 1] + k]]
    new = np.ones(len(order), bool)
    new[same] = False
    return order[new], np.diff(np.append(np.flatnonzero(new), len(order))) > 1


def _offers(part: int, keys: np.ndarray, contexts: np.ndarray, many: np.ndarray | None, buckets: int) -> pa.Table:
    """One row per bucket with a part's distinct keys and which of them it has more than once.

    Contexts choose the buckets. Those of windows (where ``many`` is known) are needed for nothing else and left out.
    """
    windows = many is not None
    keys, index, counts = np.unique(keys, return_index=True, return_counts=True)
    contexts, many = contexts[index], counts > 1 if many is None else many[index]
    bucket = (contexts % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    columns, bucket = [c[order] for c in (keys, contexts, many)], bucket[order]
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
    if windows:
        columns[1] = columns[1][:0]
    cells = [[c[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for c in columns]
    used = bucket[bounds[:-1]]
    return pa.table([pa.array([part] * len(used), pa.int64()), pa.array(used, pa.int64()), *(pa.array(c, pa.binary()) for c in cells)], names=["part", "bucket", "keys", "contexts", "many"])


def _texts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return (c for b in table.to_batches() for c in chunks(b))


def _offer_stretches(window: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        found = [stretches(c.column("text"), window) for c in _texts(table)]
        keys, contexts = (np.concatenate(x) for x in zip(*((s.keys, s.contexts) for s in found), strict=True))
        return _offers(table.column("part")[0].as_py(), keys, contexts, None, buckets)

    return run


def _known(table: pa.Table, kind: int) -> np.ndarray:
    rows = zip(table.column("kind").to_pylist(), table.column("keys").to_pylist(), strict=True)
    return np.unique(np.frombuffer(b"".join(k for own, k in rows if own == kind), np.uint64))


def _offer_edges(window: int, buckets: int):
    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        repeated, open_ = _known(found, REPEATED), _known(found, OPEN)
        texts, sizes = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
        for chunk in _texts(table):
            s = stretches(chunk.column("text"), window)
            edge = np.flatnonzero(np.diff(judge(s, repeated, open_)[1], prepend=False, append=False))
            first, size = edge[::2], edge[1::2] - edge[::2] - 1 + window
            texts.append(s.raw[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)])
            sizes.append(size)
        raw, at = np.concatenate(texts), np.cumsum(np.concatenate(sizes))
        one, many = distinct_windows(raw, at, window)
        return _offers(table.column("part")[0].as_py(), *Spans(raw).keys(one, one + window), many, buckets)

    return run


def _all_offers(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The keys of a bucket's offers with contexts and marks, and the part that each comes from."""
    keys, contexts, many = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("contexts", np.uint64), ("many", bool)))
    sizes = [len(m) for m in table.column("many").to_pylist()]
    return keys, contexts, many, np.repeat(table.column("part").to_numpy(), sizes)


def _answers(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """One row per kind and part with the keys it must know."""
    rows = []
    for kind, keys, parts in found:
        order = np.argsort(parts, kind="stable")
        keys, parts = keys[order], parts[order]
        bounds = np.flatnonzero(np.diff(parts, prepend=-1, append=-1)).tolist()
        rows += [(int(parts[a]), kind, keys[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()), strict=True)], names=["part", "kind", "keys"])


def _settle_stretches(table: pa.Table) -> pa.Table:
    """Tell the parts which of their stretches are repeated, and who compares the windows of which stretch."""
    keys, contexts, many, parts = _all_offers(table)
    order = np.lexsort((keys, contexts))
    keys, contexts, many, parts = (x[order] for x in (keys, contexts, many, parts))
    new_context = np.diff(contexts, prepend=~contexts[:1]) != 0
    new = new_context | (np.diff(keys, prepend=~keys[:1]) != 0)
    number = np.cumsum(new) - 1
    again = (np.bincount(number) + np.bincount(number, many) > 1)[number]
    group = np.cumsum(new_context) - 1
    mixed = (np.bincount(group, new) > 1)[group]
    compare = new & mixed
    return _answers([(REPEATED, keys[again], parts[again]), (OPEN, keys[compare], parts[compare])])


def _settle_windows(table: pa.Table) -> pa.Table:
    """Tell each part which of its windows occur more than once in the corpus."""
    keys, _, many, parts = _all_offers(table)
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = (counts + np.bincount(number, many) > 1)[number]
    return _answers([(WINDOWS, keys[again], parts[again])])


def _remove(window: int, schema: StructType):
    names = schema.names

    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        known, open_, windows = (_known(found, k) for k in (REPEATED, OPEN, WINDOWS))
        done = []
        for chunk in _texts(table):
            p = stretches(chunk.column("text"), window)
            repeated, compared = judge(p, known, open_)
            place = np.flatnonzero(compared & ~repeated)
            repeated[place[np.isin(p.spans.keys(place, place + window)[0], windows)]] = True
            start = np.flatnonzero(repeated)
            gone = covered(start, start + window - 1, len(p.raw))
            begins = gone & ~np.insert(gone[:-1], 0, False)[: len(gone)]
            begins[p.at[:-1][np.diff(p.at) > 0]] |= gone[p.at[:-1][np.diff(p.at) > 0]]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[p.at]) for x in (gone, begins))
            left = np.concatenate([[0], np.cumsum(np.diff(p.at) - removed)])
            kept = pa.Array.from_buffers(pa.large_binary(), chunk.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(p.raw[~gone])])
            new = {"kept": kept.cast(pa.binary()), "n_bytes": pa.array(np.diff(p.at)), "n_removed": pa.array(removed), "n_spans": pa.array(spans)}
            done.append(pa.RecordBatch.from_arrays([new[n] if n in new else chunk.column(n) for n in names], names=names))
        return pa.Table.from_batches(done)

    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove all bytes of strings of ``window`` or more bytes that occur more than once.

    ``docs`` needs ``doc_id`` and ``text``, which is taken as UTF-8. A byte goes when one
    of the windows that hold it starts at another place too, in any text or the same one;
    every copy is removed, and windows are judged on the whole input. Strings never reach
    from one text into the next.

    Returns all columns but ``text``, and ``kept`` (binary: the remaining bytes, which may
    end within a character), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed
    stretches), which replace any of these names. Null, empty and short texts keep their
    bytes. Repeated rows are copies of each other like any other texts. ``window`` is 24
    at least, so that a third of it can hold a trigger.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "part").withColumn("text", F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = size // PART_BYTES + 1, size // PHRASE * 2 // BUCKET_KEYS + 1
    dealt = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))).repartition("part")
    texts = dealt.groupBy("part")

    settled = texts.applyInArrow(_offer_stretches(window, buckets), OFFERS).groupBy("bucket").applyInArrow(_settle_stretches, FOUND)
    edges = texts.cogroup(settled.groupBy("part")).applyInArrow(_offer_edges(window, buckets), OFFERS)
    windows = edges.groupBy("bucket").applyInArrow(_settle_windows, FOUND)
    counts = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([*(f for f in docs.schema if f.name != "text"), StructField("kept", BinaryType()), *counts])
    return texts.cogroup(settled.union(windows).groupBy("part")).applyInArrow(_remove(window, schema), schema)
