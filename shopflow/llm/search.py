"""Exact top-k full-text search: BM25 over sharded inverted indexes.

Each shard is a complete index of some documents and scores many queries at
once: common terms by a matrix product, rare ones by their postings. Queries
are whole texts, whose many common words leave hardly a document that bounds
on scores could rule out. All shards use the corpus's own statistics, so their
lists merge exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import chunks, hash_words, signed
from shopflow.llm.workspace import Workspace

SHARD_BYTES = 16_000_000  # of text in a shard
TERMS = 1_000_000  # of queries that all shards answer at once
LANGUAGES = 16  # a language with this part of a task's text has a shard of its own
POSTINGS = 100_000  # scored at once
QUERIES = 1_000  # that share a matrix of common terms
CELLS = 1_000_000  # pairs of a query and a document that are held at once
MATRIX = 4_000_000  # impacts of common terms that are held at once
PRODUCTS = 400  # of a matrix that take as long as scoring one posting
DIGITS = 9  # of scores after the point
SLACK = 1e-9  # share by which sums in another order may differ
TINY = 1e-300  # documents without a common word score 0
K1, B = 1.2, 0.75
ARRAYS = {"docs": np.int64, "lengths": np.int32, "terms": np.int64, "ends": np.int32}
PACKED = ("postings", "counts")  # one number per posting, as wide as the shard's largest needs


def _postings(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, term) pairs of a chunk with their counts, and the documents' lengths."""
    words, at = hash_words(chunk.column("text"), lower=True)
    docs = np.repeat(np.arange(chunk.num_rows), np.diff(at))
    order = np.lexsort((words, docs))
    words, docs = words[order], docs[order]
    new = np.flatnonzero(np.insert((words[1:] != words[:-1]) | (docs[1:] != docs[:-1]), 0, True)[: len(words)])
    return docs[new], signed(words[new]), np.diff(np.append(new, len(words))), np.diff(at)


def _by_language(chunk: pa.RecordBatch) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """A chunk's rows by their ``lang``, if there is such a column."""
    if "lang" not in chunk.schema.names:
        yield None, chunk
        return
    langs = chunk.column("lang").dictionary_encode(null_encoding="encode")
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        yield lang, chunk.filter(pc.equal(langs.indices, code))


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = defaultdict(list), 0
    for chunk in (c for b in batches for c in chunks(b)):
        for lang, part in _by_language(chunk):
            docs, terms, counts, lengths = _postings(part)
            waiting[lang].append((part.column("doc_id").to_numpy(), docs.astype(np.int32), terms, counts.astype(np.int32), lengths))
        size += chunk.nbytes
        if size >= SHARD_BYTES:
            yield from _shards(waiting)
            waiting, size = defaultdict(list), 0
    yield from _shards(waiting)


def _shards(waiting: dict[str | None, list[tuple]]) -> Iterator[pa.RecordBatch]:
    """A shard for each language that has much of the text, and one for the rest, smaller ones first.

    In that order, most queries know good documents before they come to a large shard in another language.
    """
    sizes = {lang: sum(len(p[1]) for p in parts) for lang, parts in waiting.items()}
    large = sorted((lang for lang in waiting if sizes[lang] * LANGUAGES >= sum(sizes.values())), key=sizes.get)
    if rest := [p for lang, parts in waiting.items() if lang not in large for p in parts]:
        yield _shard(rest)
    for lang in large:
        yield _shard(waiting[lang])


def _shard(parts: list[tuple]) -> pa.RecordBatch:
    before = np.cumsum([0, *(len(p[0]) for p in parts)])
    docs, terms, counts = (np.concatenate([p[k] + np.int32(n) if k == 1 else p[k] for p, n in zip(parts, before, strict=False)]) for k in (1, 2, 3))
    order = np.argsort(terms, kind="stable")  # documents stand in order already
    terms = terms[order]
    ends = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)[: len(terms)]) + 1
    arrays = {
        "docs": np.concatenate([p[0] for p in parts]),
        "lengths": np.concatenate([p[4] for p in parts]),
        "terms": terms[ends - 1],
        "ends": ends,
    }
    row = {name: a.astype(ARRAYS[name]).tobytes() for name, a in arrays.items()}
    for name, a in zip(PACKED, (docs, counts), strict=True):
        row[name] = a[order].astype(np.min_scalar_type(a.max(initial=0))).tobytes()
    return pa.RecordBatch.from_pylist([row | {"n_docs": len(arrays["docs"]), "n_words": int(arrays["lengths"].sum())}])


def build_index(docs: DataFrame, space: Workspace) -> DataFrame:
    """Index all documents (``doc_id``, ``text``): a row per shard, its arrays packed as binary columns.

    Terms are words at ASCII white space with A-Z in lower case. Rows without a
    doc_id are left out; null and empty texts are documents without terms. If there
    is a column ``lang``, texts of one language share shards, which makes searches
    faster and changes no result.
    """
    fields = ", ".join([*(f"{name} binary" for name in (*ARRAYS, *PACKED)), "n_docs long, n_words long"])
    lang = [F.col("lang").cast("string")] if "lang" in docs.columns else []
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *lang)
    return space.save(texts.mapInArrow(_index, fields), "index")


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        ends = np.frombuffer(row["ends"], np.int32)
        columns = [pa.array(np.frombuffer(row["terms"], np.int64)), pa.array(np.diff(ends, prepend=0).astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "holders"])


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (c for b in batches for c in chunks(b)):
        docs, terms, counts, _ = _postings(chunk)
        ids = chunk.column("doc_id").to_numpy()[docs]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(terms), pa.array(counts)], names=["query", "term", "uses"])


def telling_terms(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Turn documents into queries of all the words of their texts.

    Words that no second document holds can't find anything and are left out.
    Returns ``query`` (the doc_id), ``term`` and ``weight``, the inverse document
    frequency of BM25 times the uses in the text.
    """
    total = index.agg(F.sum("n_docs")).first()[0] or 0
    holders = index.select("terms", "ends").mapInArrow(_frequencies, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("n"))
    weight = F.col("uses") * F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    uses = docs.select("doc_id", "text").mapInArrow(_query_terms, "query long, term long, uses long")
    return uses.join(holders.where("n > 1"), "term").select("query", "term", weight.alias("weight"))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of some ranges in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _best(queries: np.ndarray, docs: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best documents; equal scores go to the smaller doc_id."""
    order = np.lexsort((ids[docs], -scores, queries))
    of = queries[order]
    return order[np.arange(len(of)) - np.searchsorted(of, of) < k]


def search_shard(
    shard: dict, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, mean_length: float, k: int, floor: np.ndarray | None = None
):
    """Each query's k best documents of a shard: query numbers, doc_ids and scores.

    ``queries`` (numbers from 0), ``terms`` and ``weights`` are parallel; a query is
    never answered by the document whose id stands at its place in ``shard["own"]``,
    which is sorted. ``floor`` has a score for each query that k documents of other
    shards reach: documents below it are left out. It is raised to what this shard adds.
    """
    a = {name: np.frombuffer(shard[name], kind) for name, kind in ARRAYS.items()}
    total = a["ends"][-1] if len(a["ends"]) else 1
    docs, counts = (np.frombuffer(shard[name], f"u{max(len(memoryview(shard[name])) // total, 1)}") for name in PACKED)
    own, size = shard["own"], len(a["docs"])
    at = np.minimum(np.searchsorted(a["terms"], terms), max(len(a["terms"]) - 1, 0))
    known = a["terms"][at] == terms if len(a["terms"]) else np.zeros(len(terms), bool)
    queries, weights, at = queries[known], weights[known], at[known]
    sizes = np.diff(a["ends"], prepend=0).astype(np.int64)
    starts = a["ends"] - sizes
    impact = counts * (K1 + 1) / (counts + K1 * (1 - B + B * a["lengths"][docs] / mean_length))

    # No document scores more than all its terms at their best. Queries that this rules out are skipped, such as those in
    # another language. Those with the most in common with the shard come first, so that neighbours share common terms.
    floor = np.zeros(len(own)) if floor is None else floor
    most = np.bincount(queries, weights * np.maximum.reduceat(impact, starts)[at], len(own)) if len(at) else np.zeros(len(own))
    most[most * (1 + SLACK) + 10.0**-DIGITS < floor] = 0
    ranked = np.argsort(-most, kind="stable")
    rank = np.empty(len(own), np.min_scalar_type(len(own)))
    rank[ranked] = np.arange(len(own))
    left = np.flatnonzero(most[queries])
    order = left[np.argsort(rank[queries[left]], kind="stable")]
    queries, weights, at = rank[queries[order]].astype(np.int64), weights[order], at[order]
    place = np.minimum(np.searchsorted(own, a["docs"]), max(len(own) - 1, 0))
    itself = np.flatnonzero(own[place] == a["docs"]) if len(own) else place[:0]
    place = rank[place[itself]].astype(np.int64)

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    asked, step = np.count_nonzero(most), max(1, CELLS // max(size, 1))
    for first in range(0, asked, QUERIES):
        last = min(first + QUERIES, asked)
        start, stop = np.searchsorted(queries, (first, last))
        # Terms that many queries and many documents have are scored by a matrix product, the others by their postings.
        pairs = np.bincount(at[start:stop], minlength=len(sizes)) * sizes
        common = np.flatnonzero(pairs * PRODUCTS > (last - first) * size)
        common = common[np.argsort(-pairs[common], kind="stable")[: MATRIX // size]]
        column = np.full(len(sizes), -1)
        column[common] = np.arange(len(common))
        matrix, spots = np.zeros((len(common), size)), _ranges(starts[common], sizes[common])
        matrix[np.repeat(np.arange(len(common)), sizes[common]), docs[spots]] = impact[spots]
        for low in range(first, last, step):
            high = min(low + step, last)
            start, stop = np.searchsorted(queries, (low, high))
            row, weight, of = queries[start:stop] - low, weights[start:stop], at[start:stop]
            many = column[of] >= 0
            factors = np.bincount(row[many] * len(common) + column[of[many]], weight[many], (high - low) * len(common))
            score = factors.reshape(high - low, len(common)) @ matrix
            _add_postings(score, row[~many], weight[~many], starts[of[~many]], sizes[of[~many]], docs, impact)
            here = (place >= low) & (place < high)
            score[place[here] - low, itself[here]] = 0
            least = np.maximum(np.partition(score, -min(k, size), axis=1)[:, -min(k, size)], floor[ranked[low:high]])
            query, doc = np.nonzero(score >= np.maximum(least - 10.0**-DIGITS, TINY)[:, None])
            # Sums in another order differ in their last bits; rounded, equal texts have equal scores.
            score = score[query, doc].round(DIGITS)
            best = _best(query, doc, a["docs"], score, k)
            full = best[k - 1 :][query[best[k - 1 :]] == query[best[: len(best) - k + 1]]] if len(best) >= k else best[:0]
            floor[ranked[low + query[full]]] = score[full]
            found.append((ranked[low + query[best]], a["docs"][doc[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _add_postings(score: np.ndarray, row: np.ndarray, weight: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray, impact: np.ndarray):
    """Add to each row of ``score`` its terms' impacts times their weights, a bounded number of postings at once."""
    ends, width = np.cumsum(sizes), score.shape[1]
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, POSTINGS), "right")
    for a, b in zip(cuts, np.append(cuts[1:], len(ends)), strict=False):
        n, places = sizes[a:b], _ranges(starts[a:b], sizes[a:b])
        first, rows = row[a], row[b - 1] + 1 - row[a]
        cells = np.repeat((row[a:b] - first) * width, n) + docs[places]
        parts = np.repeat(weight[a:b], n) * impact[places]
        score[first : first + rows] += np.bincount(cells, parts, rows * width).reshape(rows, width)


def _search(sent: Broadcast, mean_length: float, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, *asked = sent.value
        floor = np.zeros(len(own))
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: batch.column(name)[i].as_buffer() for name in (*ARRAYS, *PACKED)} | {"own": own}
                queries, docs, scores = search_shard(shard, *asked, mean_length, k, floor)
                yield pa.RecordBatch.from_arrays([pa.array(own[queries]), pa.array(docs), pa.array(scores)], names=["query", "doc_id", "score"])

    return run


def search(index: DataFrame, queries: DataFrame, space: Workspace, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest BM25 scores for each query, the query's own document left out.

    ``queries`` has ``query``, ``term`` and ``weight`` (:func:`telling_terms`).
    Returns ``query``, ``place`` (from 1), ``doc_id`` and ``score``; equal scores are
    ordered by doc_id. Queries go to the shards in blocks of about a fixed number of
    terms, so what is sent to all tasks stays small however many queries there are.
    """
    queries = space.save(queries, "queries")
    size, words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    blocks = queries.count() // TERMS + 1
    found = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow().sort_by([("term", "ascending"), ("query", "ascending")])
        own, numbers = np.unique(asked["query"].to_numpy(), return_inverse=True)
        sent = space.spark.sparkContext.broadcast((own, numbers.astype(np.int32), asked["term"].to_numpy(), asked["weight"].to_numpy()))
        job = _search(sent, (words or 0) / max(size or 0, 1) or 1.0, k)
        found.append(space.save(index.mapInArrow(job, "query long, doc_id long, score double"), f"found/block={block}"))
        sent.destroy()  # so that executors hold one block at a time
    every = reduce(DataFrame.unionAll, found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "place", "doc_id", "score")
