"""Find personal data: exact rules, and a semi-Markov conditional random field for what they miss.

The field scores whole spans of one or more words by features of the complete
span, such as its shape and the sizes of its digit groups. Dynamic programming
over spans of bounded length picks boundaries and kinds together.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
LONGEST = 5  # words in a span
LONGEST_CHARS = 100

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SPACE = frozenset(" \t\n\x0b\x0c\r")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so other places are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def rule_spans(text: str) -> list[Span]:
    """All spans that the exact rules find, by kind and then start."""
    if not _MARK.search(text):
        return []
    out = list(_emails(text)) if "@" in text else []
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an at sign; spans are only looked for there."""
    run: list[tuple[int, int]] = []
    at = _MARK.search(text)
    while at:
        start = at.start()
        while start and text[start - 1] not in _SPACE:
            start -= 1
        word = _WORD.match(text, start)
        if run and start - run[-1][1] > 1:
            yield run
            run = []
        run.append(word.span())
        at = _MARK.search(text, word.end())
    if run:
        yield run


def _core(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the marks around it."""
    inner = text[start:end]
    left = re.match(r"[^A-Za-z0-9+(]*", inner).end()
    right = len(inner) - re.match(r"[^A-Za-z0-9]*", inner[::-1]).end()
    return start + left, start + max(left, right)


def span_features(span: str) -> tuple[str, ...]:
    """What the model sees of a whole span."""
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    digits = sum(groups)
    letters = any(c.isalpha() for c in span)
    marks = "".join(sorted(set(re.sub(r"[\w\s]", "", span))))
    return (
        "any",
        f"shape {shape[:24]}",
        f"digits {min(digits, 20)} {letters}",
        f"groups {'-'.join(map(str, groups[:6]))} {letters}",
        f"marks {marks[:8]} {letters}",
        f"words {span.count(' ') + 1}",
    )


Weights = dict[tuple[str, str], float]
Segment = tuple[int, int, str]


def _segments(text: str, run: list[tuple[int, int]]) -> Iterator[tuple[int, int, str]]:
    """Candidate spans of a region by first and last word (exclusive), with their text."""
    for i in range(len(run)):
        for j in range(i + 1, min(i + LONGEST, len(run)) + 1):
            a, b = _core(text, run[i][0], run[j - 1][1])
            if 0 < b - a <= LONGEST_CHARS:
                yield i, j, text[a:b]


def _log_add(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _chances(size: int, scored: list[tuple[int, int, str, float]]) -> list[float]:
    """How probable each scored segment is, over all ways to cut the region."""
    ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
    by_end, by_start = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
    for i, j, _, score in scored:
        by_end[j].append((i, score))
        by_start[i].append((j, score))
    for j in range(1, size + 1):
        ahead[j] = _log_add([ahead[j - 1], *(ahead[i] + s for i, s in by_end[j])])
    for i in range(size - 1, -1, -1):
        behind[i] = _log_add([behind[i + 1], *(behind[j] + s for j, s in by_start[i])])
    return [math.exp(ahead[i] + s + behind[j] - ahead[size]) for i, j, _, s in scored]


def fit_spans(regions: list[tuple[int, list[tuple[int, int, str]], set[Segment]]], rounds: int = 12, rate: float = 0.3) -> Weights:
    """Fit the weights by gradient steps on the likelihood of the true segments.

    Each region has its number of words, its candidate spans and the true ones.
    """
    weights: Weights = {}
    squares: Counter = Counter()
    seen = [(size, {(i, j): span_features(s) for i, j, s in spans}, true) for size, spans, true in regions]
    for _ in range(rounds):
        for size, spans, true in seen:
            scored = [(i, j, kind, sum(weights.get((kind, f), 0.0) for f in own)) for (i, j), own in spans.items() for kind in KINDS]
            for (i, j, kind, _), chance in zip(scored, _chances(size, scored), strict=True):
                slope = ((i, j, kind) in true) - chance
                if abs(slope) > 1e-3:
                    for f in spans[i, j]:
                        squares[kind, f] += slope * slope
                        weights[kind, f] = 0.9995 * weights.get((kind, f), 0.0) + rate * slope / math.sqrt(1e-2 + squares[kind, f])
    return weights


def kind_scores(weights: Weights) -> Callable[[str], list[tuple[str, float]]]:
    """The kinds that the model gives a span a positive score for, remembered for spans seen before."""

    def score(span: str) -> list[tuple[str, float]]:
        own = span_features(span)
        found = ((kind, sum(weights.get((kind, f), 0.0) for f in own)) for kind in KINDS)
        return [x for x in found if x[1] > 0]

    return lru_cache(50_000)(score)


def best_spans(text: str, scores: Callable[[str], list[tuple[str, float]]]) -> list[Span]:
    """The most probable spans of a text, given the :func:`kind_scores` of a model."""
    out: list[Span] = []
    for run in _regions(text):
        best: list[tuple[float, Segment | None]] = [(0.0, None)] * (len(run) + 1)
        by_end: dict[int, list[tuple[int, str]]] = {}
        for i, j, s in _segments(text, run):
            by_end.setdefault(j, []).append((i, s))
        for j in range(1, len(run) + 1):
            best[j] = (best[j - 1][0], None)
            for i, s in by_end.get(j, ()):
                for kind, score in scores(s):
                    if best[i][0] + score > best[j][0]:
                        best[j] = (best[i][0] + score, (i, j, kind))
        j = len(run)
        while j:
            if segment := best[j][1]:
                i, _, kind = segment
                out.append((kind, *_core(text, run[i][0], run[j - 1][1])))
                j = i
            else:
                j -= 1
    return out


def _practice(seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Made-up texts for training: personal data in other spellings, and numbers that aren't personal."""
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    for _ in range(150):
        phone = rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}"])
        card = rng.choice([digits(16), " ".join(digits(4) for _ in range(4)), "-".join(digits(4) for _ in range(4))])
        for kind, value in (("phone", phone), ("card", card)):
            yield f"on {value} it", [(kind, 3, 3 + len(value))]
        other = [digits(rng.randint(1, 8)), f"{digits(1)}.{digits(1)}", f"{digits(1)}.{digits(1)}.{digits(2)}", f"20{digits(2)}-{digits(2)}-{digits(2)}"]
        other += [f"{digits(2)}:{digits(2)}", f"{digits(3)},{digits(3)}", f"{digits(2)}%", f"{digits(4)} {digits(3)}", hashlib.md5(digits(9).encode()).hexdigest()]
        yield f"on {rng.choice(other)} it", []


def _examples(text: str, spans: list[Span]) -> Iterator[tuple[int, list[tuple[int, int, str]], set[Segment]]]:
    """Training regions of a text; those with a span that doesn't fit the words are left out."""
    for run in _regions(text):
        if len(run) > 20:
            continue
        found = list(_segments(text, run))
        places = {_core(text, run[i][0], run[j - 1][1]): (i, j) for i, j, _ in reversed(found)}
        own = [s for s in spans if s[1] < run[-1][1] and s[2] > run[0][0]]
        unsure = any(13 <= sum(map(str.isdigit, s)) <= 19 and not re.search(r"[^0-9 -]", s) for _, _, s in found)
        fits = [places.get(_core(text, a, b)) for _, a, b in own]
        if all(fits) and (own or not unsure):  # a long number that fails the card check may be a mistyped card
            yield len(run), found, {(*p, s[0]) for p, s in zip(fits, own, strict=True)}


def fit_from_rules(docs: DataFrame, max_rows: int = 4000) -> Weights:
    """Learn from what the rules find in at most ``max_rows`` documents, chosen by a hash of doc_id, and from made-up variants."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.col("text").cast("string"))
    chosen = marked.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_rows)  # so small that it can be broadcast

    def regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (t for b in batches for t in b.column("text").to_pylist()):
            found = [x for x in _examples(text, rule_spans(text))]
            if found:
                rows = [{"size": n, "spans": [f"{i} {j} {s}" for i, j, s in spans], "true": [f"{i} {j} {k}" for i, j, k in true]} for n, spans, true in found]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("size", pa.int64()), ("spans", pa.list_(pa.string())), ("true", pa.list_(pa.string()))]))

    rows = marked.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(regions, "size long, spans array<string>, true array<string>")

    def triple(x: str) -> tuple[int, int, str]:
        i, j, s = x.split(" ", 2)
        return int(i), int(j), s

    learn = [(r.size, [triple(x) for x in r.spans], {triple(x) for x in r.true}) for r in rows.orderBy(F.xxhash64("spans")).limit(max_rows).collect()]
    learn += [x for text, spans in _practice() for x in _examples(text, spans)]
    random.Random(0).shuffle(learn)
    return fit_spans(learn)


def _written(spans: Iterable[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, weights: Weights) -> DataFrame:
    """Per document, the spans of emails, IP addresses, payment cards and phone numbers.

    Returns ``doc_id``, the numbers of spans that the rules find (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), those spans in ``rule_spans`` and, with the
    model's further ones, in ``spans``. Spans read ``kind:start:end`` in characters,
    end exclusive, by kind and then start, joined by commas. A span of the model that
    touches one of the rules is left out. Null text counts as empty.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = kind_scores(weights)
        for chunk in (c for b in batches for c in chunks(b)):
            rows = []
            for text in chunk.column("text").to_pylist():
                rules = rule_spans(text or "")
                more = best_spans(text, scores) if text and _MARK.search(text) else []
                more = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in rules)]
                counts = Counter(k for k, _, _ in rules)
                rows.append((*(counts[k] for k in KINDS), _written(rules), _written([*rules, *more])))
            columns = [pa.array(c, pa.int64() if n < 4 else pa.string()) for n, c in enumerate(zip(*rows, strict=True))]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *columns], names=["doc_id", *(f"n_{k}" for k in KINDS), "rule_spans", "spans"])

    fields = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, rule_spans string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, fields)
