"""Ordinal quality grades of texts, learned from graded ratings.

A cumulative-link model: one linear score of the text, and ordered thresholds
that cut it into grades. All grades share the weights. Features are the
different words of a text (hashed) and how it is written: its shares of capital
letters, of punctuation and of repeated words, in steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.llm.flat import flat_bytes, row_slices, words
from condmon.llm.shipping import ship_package

WORD_BUCKETS = 1 << 18
STEPS = 12
FEATURES = WORD_BUCKETS + 3 * STEPS
#: Rated documents learned from, chosen by a hash of their ids.
RATED_DOCUMENTS = 12_000
FEWEST_DOCUMENTS = 3

_KIND = np.zeros(256, np.int8)
_KIND[[*range(97, 123), *range(192, 256)]] = 1
_KIND[65:91] = 2
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 3


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: feature numbers, and each text's offsets in them.

    A text without words has no features.
    """
    for i, j in row_slices(texts):
        found = words(texts[i:j])
        rows, n = found.rows, found.counts
        pairs = np.unique(rows * WORD_BUCKETS + (found.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
        distinct = np.bincount(pairs // WORD_BUCKETS, minlength=j - i)
        data, at = flat_bytes(texts[i:j])
        kinds = [np.concatenate([[0], np.cumsum(_KIND[data] == k)]) for k in (1, 2, 3)]
        small, capital, marks = (k[at[1:]] - k[at[:-1]] for k in kinds)
        has = np.flatnonzero(n)
        shares = (
            capital / np.maximum(small + capital, 1),
            np.sqrt(marks / np.maximum(small + capital + marks, 1)),
            (distinct / np.maximum(n, 1)) ** 2,
        )
        steps = [WORD_BUCKETS + k * STEPS + np.minimum(s[has] * STEPS, STEPS - 1).astype(np.int64) for k, s in enumerate(shares)]
        row = np.concatenate([pairs // WORD_BUCKETS, has, has, has])
        feature = np.concatenate([pairs % WORD_BUCKETS, *steps])
        order = np.argsort(row, kind="stable")
        yield feature[order], np.searchsorted(row[order], np.arange(j - i + 1))


@dataclass
class GradeModel:
    """Weights of the features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more... for each score."""
        return 1 / (1 + np.exp(self.thresholds - scores[:, None]))

    def scores(self, feature: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[feature], dtype=np.float64)])
        return sums[at[1:]] - sums[at[:-1]]


def fit(feature: np.ndarray, at: np.ndarray, grades: np.ndarray, steps: int = 250, penalty: float = 1e-3) -> GradeModel:
    """Maximum likelihood with a penalty on large weights, by Adam.

    Words that fewer than ``FEWEST_DOCUMENTS`` of the texts hold get no weight.
    """
    rows = np.repeat(np.arange(len(grades)), np.diff(at))
    at_end = np.diff(at) > 0
    common = np.bincount(feature, minlength=FEATURES) >= FEWEST_DOCUMENTS
    rows, feature = rows[common[feature]], feature[common[feature]]
    levels = int(grades.max()) if len(grades) else 1
    weights = np.zeros(FEATURES)
    # The first threshold and the logarithms of the gaps keep the order.
    free = np.zeros(max(levels, 1))
    moments = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(len(free)), np.zeros(len(free))]
    for step in range(1, steps + 1):
        thresholds = np.concatenate([free[:1], free[0] + np.cumsum(np.exp(free[1:]))])
        scores = np.bincount(rows, weights[feature], len(grades))
        below = 1 / (1 + np.exp(scores[:, None] - thresholds))
        below = np.concatenate([np.zeros((len(grades), 1)), below, np.ones((len(grades), 1))], axis=1)
        own = np.arange(len(grades))
        upper, lower = below[own, grades + 1], below[own, grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope = (1 - upper - lower) * at_end / max(len(grades), 1)
        up = np.bincount(grades, upper * (1 - upper) / chance, levels + 1)[:levels]
        down = np.bincount(grades, lower * (1 - lower) / chance, levels + 1)[1:]
        moved = -(up - down) / max(len(grades), 1)
        gaps = np.cumsum(moved[::-1])[::-1]
        gaps[1:] *= np.exp(free[1:])
        for values, gradient, k, rate in (
            (weights, np.bincount(feature, slope[rows], FEATURES) + penalty * weights, 0, 0.05),
            (free, gaps, 2, 0.05),
        ):
            moments[k] = 0.9 * moments[k] + 0.1 * gradient
            moments[k + 1] = 0.99 * moments[k + 1] + 0.01 * gradient**2
            values -= rate * (moments[k] / (1 - 0.9**step)) / (np.sqrt(moments[k + 1] / (1 - 0.99**step)) + 1e-8)
    return GradeModel(weights.astype(np.float32), np.concatenate([free[:1], free[0] + np.cumsum(np.exp(free[1:]))]))


def _packed_features(text: Column) -> Column:
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = features(texts)
            yield pa.array([f[a:b].astype(np.int32).tobytes() for f, at in found for a, b in zip(at[:-1], at[1:])], pa.binary())

    return run(text)


def learn_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Learn from ``ratings`` (id and integer ``grade`` from 0).

    At most ``RATED_DOCUMENTS`` are used. Ratings without a document, without a
    grade or with a negative one don't count; without any ratings all texts get the highest grade.
    """
    ship_package(docs.sparkSession)
    chosen = ratings.where("grade >= 0").select(id_col, "grade").orderBy(F.xxhash64(id_col), id_col).limit(RATED_DOCUMENTS)
    rated = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    rows = rated.select(id_col, "grade", _packed_features(F.col(text_col)).alias("f")).collect()
    rows.sort(key=lambda r: r[0])
    lists = [np.frombuffer(r["f"], np.int32) for r in rows]
    if not rows:
        return GradeModel(np.zeros(FEATURES, np.float32), np.array([-1.0]))
    at = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return fit(np.concatenate(lists).astype(np.int64), at, np.array([r["grade"] for r in rows], np.int64))


def grade(text: Column, model) -> Column:
    """Expected grade of a text and the probability of the highest grade.

    ``model`` is a broadcast :class:`GradeModel`. Texts that are NULL or have no
    words get 0 for both.
    """

    @F.arrow_udf("struct<expected_grade: double, top_probability: double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            expected, top = [np.zeros(0)], [np.zeros(0)]
            for feature, at in features(texts):
                tail = model.value.at_least(model.value.scores(feature, at)) * (np.diff(at) > 0)[:, None]
                expected.append(tail.sum(axis=1))
                top.append(tail[:, -1])
            yield pa.StructArray.from_arrays([np.concatenate(expected), np.concatenate(top)], ["expected_grade", "top_probability"])

    return run(text)


def add_grades(docs: DataFrame, model: GradeModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``top_probability`` and ``selected`` (the highest
    grade has at least the probability ``threshold``), replacing such columns."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("expected_grade", "top_probability", "selected")]
    graded = docs.select(*others, grade(F.col(text_col), sent).alias("_grade")).select(*others, "_grade.*")
    return graded.withColumn("selected", F.col("top_probability") >= threshold)
