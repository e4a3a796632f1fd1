"""Quality classifier: ordinal cumulative-link regression on graded documents.

One weight per hashed text feature is shared by all grades; ordered thresholds
cut the resulting score into grades: P(grade > k) = sigmoid(score - threshold k).
The model gives each document an expected grade and the probability of the best
grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopflow.llm.words import chunks, hash_spans, mix, word_bounds

BITS = 22  # of the feature space: 4 million weights of 4 bytes
STEM = 6  # bytes at the start of a word


@dataclass(frozen=True)
class QualityModel:
    """The features that tell grades apart, their weights, and the ordered thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def table(self) -> np.ndarray:
        """The weights of all features; large, so it is made where it is used."""
        every = np.zeros(1 << BITS, np.float32)
        every[self.features] = self.weights
        return every


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text in a row, and the index of each text's first one.

    Features are the lower-case words, their first six bytes, the last two bytes of words as written
    (marks stuck to words), words in capitals, and how many words are repeats,
    in tenths.
    """
    raw, starts, ends, at = word_bounds(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(at))
    words = hash_spans(raw, starts, ends, lower=True)
    tail = np.maximum(starts, ends - 2)
    marks = mix(raw[tail].astype(np.uint64) * np.uint64(256) + raw[ends - 1] + np.uint64(1 << 20))
    capital = (raw >= 65) & (raw <= 90)
    shout = capital[starts] & capital[np.minimum(starts + 1, ends - 1)] & (ends - starts > 1)
    place = np.uint64(64 - BITS)
    word_keys = np.unique((rows.astype(np.uint64) << np.uint64(32)) | (words >> place))
    total, distinct = np.diff(at), np.bincount((word_keys >> np.uint64(32)).astype(np.int64), minlength=len(texts))
    repeats = 10 - (10 * distinct) // np.maximum(total, 1)
    stems = hash_spans(raw, starts, np.minimum(ends, starts + STEM), lower=True) + np.uint64(1)
    every = np.arange(len(texts), dtype=np.uint64) << np.uint64(32)
    keys = np.unique(
        np.concatenate(
            [
                word_keys,
                (rows.astype(np.uint64) << np.uint64(32)) | (marks >> place),
                (rows.astype(np.uint64) << np.uint64(32)) | (mix(stems) >> place),
                (rows[shout].astype(np.uint64) << np.uint64(32)) | (mix(np.uint64([1 << 40])) >> place),
                every | (mix(repeats.astype(np.uint64) + np.uint64(1 << 41)) >> place),
            ]
        )
    )
    owner = (keys >> np.uint64(32)).astype(np.int64)
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), np.searchsorted(owner, np.arange(len(texts) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(features: np.ndarray, at: np.ndarray, grades: np.ndarray, steps: int = 600, decay: float = 1e-4, clear: float = 4.0) -> QualityModel:
    """Fit weights and thresholds by gradient steps on the mean log-likelihood of the grades.

    A feature counts in proportion to how clearly, in standard errors beyond
    ``clear``, the grades of the documents that have it differ from the rest.
    So a rare but telling word gets its weight, and the many words that say
    nothing can't add up to noise. Features can only lower a grade, so a long
    text can't make up for a fault.
    """
    n, levels = len(grades), max(2, int(grades.max(initial=0)) + 1)
    rows = np.repeat(np.arange(n), np.diff(at))
    away = grades - grades.mean() if n else np.zeros(0)
    spread = np.sqrt(np.bincount(features, minlength=1 << BITS)) * max(float(away.std()) if n else 0.0, 1e-9)
    scale = np.maximum(np.abs(np.bincount(features, away[rows], 1 << BITS)) / np.maximum(spread, 1e-9) - clear, 0)
    telling = scale[features] > 0
    used, features = np.unique(features[telling], return_inverse=True)
    rows, scale = rows[telling], np.sqrt(scale[used])
    above = (np.bincount(grades, minlength=levels)[::-1].cumsum()[::-1][1:] + 0.5) / (n + 1)
    cuts = -np.log(above / (1 - above))
    weights = np.zeros(len(used))
    means, squares = [np.zeros_like(weights), np.zeros_like(cuts)], [np.zeros_like(weights), np.zeros_like(cuts)]
    each, wide = np.arange(n), np.full((n, 1), np.inf)
    for step in range(1, steps + 1):
        score = np.bincount(rows, (scale * weights)[features], n)
        edges = np.hstack([-wide, cuts[None, :] - score[:, None], wide])  # P(grade <= k) at each edge
        p = _sigmoid(edges)
        slope = p * (1 - p)
        low, high = slope[each, grades], slope[each, grades + 1]
        likely = np.maximum(p[each, grades + 1] - p[each, grades], 1e-9)
        by_score = (high - low) / likely / n
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, grades, low / likely / n)
        np.add.at(by_cut, grades + 1, -high / likely / n)
        gradients = [scale * np.bincount(features, by_score[rows], len(used)) + decay * weights, by_cut[1:-1]]
        for k, (value, g) in enumerate(zip((weights, cuts), gradients, strict=True)):
            means[k] = 0.9 * means[k] + 0.1 * g
            squares[k] = 0.99 * squares[k] + 0.01 * g * g
            value -= 0.05 * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-7)
        np.minimum(weights, 0, out=weights)
        cuts.sort()
    weights = (scale * weights).astype(np.float32)
    return QualityModel(used[weights != 0].astype(np.int32), weights[weights != 0], cuts)


def fit_quality(docs: DataFrame, ratings: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Learn from graded documents.

    ``ratings`` has ``doc_id`` and ``grade`` (0, 1, 2, ...; higher is better).
    At most ``max_rows`` of those that belong to a document are used, chosen by a hash
    of doc_id; the model is fitted in one task. Rows with a null id or grade are ignored.
    Without any usable row the model gives all documents the best grade for certain.
    """
    usable = ratings.where("doc_id is not null and grade is not null")
    rated = usable.select(F.col("doc_id").cast("long"), F.col("grade").cast("int").alias("grade")).distinct()
    rated = rated.join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows)  # so small that it can be broadcast
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(rated), "doc_id")

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts, grades = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for chunk in (c for b in batches for c in chunks(b)):
            features, at = text_features(chunk.column("text"))
            found.append(features)
            counts.append(np.diff(at))
            grades.append(chunk.column("grade").to_numpy(zero_copy_only=False).astype(np.int64))
        if len(grades) == 1:
            return
        at = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        model = fit_ordinal(np.concatenate(found), at, np.concatenate(grades))
        columns = [pa.array([x.tobytes()], pa.binary()) for x in (model.features, model.weights, model.thresholds)]
        yield pa.RecordBatch.from_arrays(columns, names=["features", "weights", "thresholds"])

    # Only the rated texts move to the one task; their order is fixed, so that the model is the same in every run.
    ordered = texts.repartition(1).sortWithinPartitions("doc_id", "grade")
    row = ordered.mapInArrow(fit, "features binary, weights binary, thresholds binary").first()
    if row is None:  # no rating at all
        return QualityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), np.array([-np.inf]))
    return QualityModel(np.frombuffer(row.features, np.int32), np.frombuffer(row.weights, np.float32), np.frombuffer(row.thresholds))


def rate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``expected_grade`` and ``best_probability`` (of the best grade) to each document.

    All other columns are kept; columns with these two names are replaced. Null
    and empty texts are rated by the features that they have.
    """
    docs = docs.drop("expected_grade", "best_probability")
    names = [*docs.columns, "expected_grade", "best_probability"]

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.table()
        for chunk in (c for b in batches for c in chunks(b)):
            features, at = text_features(chunk.column("text"))
            rows = np.repeat(np.arange(chunk.num_rows), np.diff(at))
            score = np.bincount(rows, weights[features], chunk.num_rows)
            above = _sigmoid(score[:, None] - model.thresholds[None, :])
            columns = [*chunk.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = StructType([*docs.schema, StructField("expected_grade", DoubleType()), StructField("best_probability", DoubleType())])
    return docs.mapInArrow(rate, fields)


def grade_labels(labels: DataFrame) -> DataFrame:
    """Grades from two marks: 2 for good and harmless, 1 for one fault, 0 for two.

    ``labels`` has ``doc_id``, ``quality`` (1: good) and ``toxic`` (1: harmful).
    """
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that have the best grade with a probability of at least ``least``, with their ratings.

    Without a usable label of any of the documents, all are kept.
    """
    return rate_quality(docs, fit_quality(docs, grade_labels(labels))).where(F.col("best_probability") >= least)
