"""Words of whole texts as arrays: splitting and hashing without a Python loop per word.

Words are the longest runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Hashes are 64 bits wide and equal
in every process, so they can be compared across tasks and tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that close values end far apart."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n bytes
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``limit`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's offset in them; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, each word's start and end in them, and the index of each text's first word (one more at the end)."""
    raw, at = text_bytes(texts)
    word = (raw != 0x20) & (raw - np.uint8(0x09) > 4)
    joint = np.zeros(len(raw) + 1, bool)  # where texts touch each other without white space
    joint[at] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | joint[1:-1]
    last[:-1] &= ~word[1:] | joint[1:-1]
    starts = np.flatnonzero(first)
    return raw, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word (one more at the end).

    ``lower`` takes A-Z as a-z; other letters keep their case.
    """
    raw, starts, ends, at = word_bounds(texts)
    return hash_spans(raw, starts, ends, lower), at


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of stretches of bytes, taken eight bytes at a time."""
    padded = np.zeros(len(raw) + 8, np.uint8)
    padded[: len(raw)] = _LOWER[raw] if lower else raw
    eights = np.ndarray((len(raw) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from each place on
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(1))
    rest, at = np.flatnonzero(left > 0), starts
    while len(rest):
        more = left[rest]
        out[rest] = mix(out[rest] * np.uint64(0x9E3779B97F4A7C15) + (eights[at[rest]] & _FIRST[np.minimum(more, 8)]))
        left, at = left - 8, at + 8
        rest = rest[more > 8]
    return out


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, where so many follow."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out, done, power, span = None, 0, words, 1
    while True:  # runs of 1, 2, 4, ... words, joined as the binary digits of the length say
        if length & span:
            out = power if out is None else mix(out[: len(power) - done] * np.uint64(0x9E3779B97F4A7C15) + power[done:])
            done += span
        if done == length:
            return out[: len(words) - length + 1]
        power = mix(power[: len(power) - span] * np.uint64(0xD6E8FEB86659FD93) + power[span:])
        span *= 2


def signed(x: np.ndarray) -> np.ndarray:
    """Hashes as Spark's 64-bit integers."""
    return np.ascontiguousarray(x).view(np.int64)
