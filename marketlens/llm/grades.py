"""Grades documents with an ordinal regression on hashed text.

One weight per hashed word feature gives each document a score. Ordered thresholds cut the scores
into grades: P(grade <= k) = sigmoid(threshold_k - score). So all grades share the weights, and
the model gives both an expected grade and the probability of reaching a grade, by which
documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import map_texts
from marketlens.llm.text import ALPHANUMERIC, LOWER, WHITE_SPACE, mix, pieces, span_hash, split_words, utf8
from marketlens.workers import share_package

BUCKETS = 1 << 20


class GradeModel(NamedTuple):
    """Feature weights and ascending thresholds; no thresholds if nothing was rated."""

    weights: np.ndarray
    thresholds: np.ndarray


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, value) of each feature of each text, by row.

    Features are words (A-Z lower-cased), their first four bytes, which stand for the stem, runs of
    punctuation, words in capitals and words that repeat the one before. A value is the square root of the feature's share of the text.
    """
    data, offsets = utf8(texts)
    words = split_words(data, offsets, ALPHANUMERIC, lower=True)
    marks = split_words(data, offsets, ~ALPHANUMERIC & ~WHITE_SPACE)
    row = words.row
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    size = words.end - words.start
    loud = (capitals[words.end] - capitals[words.start] == size) & (size > 1)
    again = np.zeros(len(row), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1])
    stems = span_hash(mix(LOWER)[data], words.start, np.minimum(words.end, words.start + 4))
    buckets = np.concatenate([words.hash % np.uint64(BUCKETS), stems % np.uint64(BUCKETS), marks.hash % np.uint64(BUCKETS),
                              np.full(loud.sum(), 1, np.uint64), np.full(again.sum(), 2, np.uint64)])
    rows = np.concatenate([row, row, marks.row, row[loud], row[again]])
    keys, counts = np.unique(rows.astype(np.int64) * BUCKETS + buckets.astype(np.int64), return_counts=True)
    row, bucket = keys // BUCKETS, keys % BUCKETS
    total = np.maximum(np.diff(words.offsets), 1)
    return row, bucket.astype(np.int32), np.sqrt(counts / total[row]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def at_most(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade <= k) for every score and every grade k, the last of which is 1."""
    below = _sigmoid(thresholds[None, :] - scores[:, None])
    return np.hstack([below, np.ones((len(scores), 1))])


def fit(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 750,
        rate: float = 2.0, decay: float = 1e-6, batch: int = 128) -> GradeModel:
    """Weights and thresholds by about ``steps`` gradient steps, with a step size for each weight
    (Adagrad)."""
    top = int(grades.max())
    share = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / len(grades)
    share = np.clip(share, 0.01, 0.99)
    thresholds = np.log(share / (1 - share))
    weights, past = np.zeros(BUCKETS, np.float32), np.full(BUCKETS, 1e-4, np.float32)
    threshold_past = np.full(top, 1e-4)
    random = np.random.default_rng(0)
    for _ in range(max(1, round(steps * batch / len(grades)))):
        order = random.permutation(len(grades))
        for k in range(0, len(order), batch):
            some = order[k:k + batch]
            index = np.concatenate([features[i][0] for i in some])
            value = np.concatenate([features[i][1] for i in some])
            row = np.repeat(np.arange(len(some)), [len(features[i][0]) for i in some])
            scores = np.bincount(row, weights[index] * value, len(some))
            y = grades[some]
            ends = np.hstack([np.zeros((len(some), 1)), at_most(scores, thresholds)])
            low, high = ends[np.arange(len(some)), y], ends[np.arange(len(some)), y + 1]
            slope = low + high - 1  # of the log-likelihood, by the score
            used, back = np.unique(index, return_inverse=True)
            step = np.bincount(back, slope[row] * value) / len(some) - decay * weights[used]
            past[used] += step ** 2
            weights[used] += rate * step / np.sqrt(past[used])
            chance = np.maximum(high - low, 1e-6)
            change = np.zeros(top + 2)
            np.add.at(change, y + 1, high * (1 - high) / chance)
            np.add.at(change, y, -low * (1 - low) / chance)
            change = change[1:-1] / len(some)
            threshold_past += change ** 2
            thresholds = np.sort(thresholds + 0.1 * rate * change / np.sqrt(threshold_past))
    return GradeModel(weights, thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = 12_000) -> GradeModel:
    """A model fitted to ``ratings`` (doc_id, grade from 0) of ``docs`` (doc_id, text).

    At most ``max_rated`` rated documents are used, those whose ids come first by hash. Null
    grades are left out. Their features, not their texts, are brought to the driver.
    """
    share_package(docs.sparkSession)
    rated = (ratings.where("grade is not null and doc_id is not null")
             .groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            row, bucket, value = text_features(piece.column("text"))
            ends = pa.array(np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("grade"), pa.ListArray.from_arrays(ends, pa.array(bucket)),
                 pa.ListArray.from_arrays(ends, pa.array(value))], names=["doc_id", "grade", "bucket", "value"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
            .mapInArrow(extract, f"doc_id {id_type}, grade int, bucket array<int>, value array<float>")
            .toArrow().sort_by("doc_id"))
    grades = rows.column("grade").to_numpy()
    if not len(grades) or grades.max() < 1:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(0))
    features = []
    for buckets, values in zip(rows.column("bucket").chunks, rows.column("value").chunks, strict=True):
        features += [(buckets[k].values.to_numpy(), values[k].values.to_numpy()) for k in range(len(buckets))]
    return fit(features, grades)


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int, min_probability: float = 0.5) -> DataFrame:
    """Documents with expected_grade, tail_probability (of grade ``wanted`` or higher) and selected.

    ``selected`` says whether tail_probability reaches ``min_probability``. A null or empty text
    has no features, so only the thresholds speak. Without a fitted model the two measures are
    null and every document is selected. Other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        weights, thresholds = shared.value
        n = piece.num_rows
        if not len(thresholds):
            return {"expected_grade": pa.nulls(n, pa.float64()), "tail_probability": pa.nulls(n, pa.float64()),
                    "selected": pa.array(np.ones(n, bool))}
        row, bucket, value = text_features(piece.column("text"))
        below = at_most(np.bincount(row, weights[bucket] * value, n), thresholds)
        tail = 1 - below[:, wanted - 1] if 0 < wanted < below.shape[1] else np.full(n, float(wanted <= 0))
        return {"expected_grade": pa.array((1 - below).sum(axis=1)), "tail_probability": pa.array(tail),
                "selected": pa.array(tail >= min_probability)}

    return map_texts(docs, grade, "expected_grade double, tail_probability double, selected boolean")
