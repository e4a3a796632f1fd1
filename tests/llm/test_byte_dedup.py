"""Removal of repeated byte strings against a plain search of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import byte_dedup
from shopflow.llm.words import text_bytes

SCHEMA = "doc_id long, text string, n_spans string"


def _texts() -> list[str | None]:
    rng = random.Random(3)

    def text(n: int) -> str:
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    base = text(400)
    out = [text(rng.randint(0, 200)) for _ in range(20)]
    for _ in range(12):  # copies with an edit
        at = rng.randrange(400)
        out.append(base[:at] + text(3) + base[at + rng.randint(0, 9) :])
    passage = text(60)
    out += [text(30) + passage + text(50), text(7) + passage[5:], passage, "la" * 300, "x" * 500, "\0" * 60 + "a", "\0" * 61, "", None, base, base, "é" * 40]
    return out


def _plain(texts: list[str | None], window: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if times[d[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("window", "phrase", "part"), [(24, 4, 500), (40, 16, 8 << 20), (25, 2, 2000)])
def test_removed_bytes_equal_a_search_of_all_windows(spark, monkeypatch, window, phrase, part):
    monkeypatch.setattr(byte_dedup, "PHRASE", phrase)
    monkeypatch.setattr(byte_dedup, "PART_BYTES", part)
    monkeypatch.setattr(byte_dedup, "BUCKET_KEYS", 1000)
    texts = _texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, "extra") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = byte_dedup.remove_repeated_bytes(docs, window).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == Counter(_plain(texts, window))


def test_text_order_puts_equal_windows_side_by_side():
    texts = [t for t in _texts() if t and "\0" not in t]
    raw, at = text_bytes(pa.array(texts))
    one, many = byte_dedup.distinct_windows(raw, at, 30)
    data = raw.tobytes()
    times = Counter(data[i : i + 30] for a, b in zip(at[:-1], at[1:], strict=True) for i in range(a, b - 29))
    assert {data[i : i + 30]: bool(m) for i, m in zip(one, many, strict=True)} == {w: n > 1 for w, n in times.items()}
    assert len(one) == len(times)
    order = byte_dedup.text_order(raw, at, 64)
    ends = at[np.searchsorted(at, order, "right")]
    starts = [data[i : min(e, i + 64)] for i, e in zip(order.tolist(), ends.tolist(), strict=True)]
    assert starts == sorted(starts)


def test_empty_table(spark):
    assert byte_dedup.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
