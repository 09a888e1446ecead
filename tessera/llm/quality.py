"""Text quality by ordinal regression on graded ratings.

All grades share one weight per hashed text feature; ordered thresholds cut the
common scale into grades (cumulative logit: the probability of a grade above ``k`` is
the logistic function of the text's value less threshold ``k``).  A text gets the
expected grade, and the probability of reaching a wanted grade for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import fit_sample
from tessera.llm.textops import mix, words

FEATURES = 1 << 18
#: The model is fitted to at most so many rated texts, none longer than so many bytes.
TRAIN_TEXTS, TRAIN_TEXT_BYTES = 8_000, 1 << 20

#: Kinds of bytes that make up a word's shape: lower case, upper case, digit, other ASCII, beyond ASCII.
KINDS = np.array([4 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


@dataclass
class Features:
    """Hashed features of every word of a column (itself, its shape, its last byte) and each text's first word."""

    features: np.ndarray
    offsets: np.ndarray

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean over each text's words of the sum of ``values`` (one per feature and word); 0 without words."""
        total = np.concatenate([[0.0], np.cumsum(values.sum(axis=0, dtype=np.float64))])
        return (total[self.offsets[1:]] - total[self.offsets[:-1]]) / np.maximum(np.diff(self.offsets), 1)


def features(texts: pa.Array) -> Features:
    found = words(texts)
    kinds = np.zeros((5, len(found.data) + 1), np.int32)
    for kind in range(5):
        np.cumsum(KINDS[found.data] == kind, out=kinds[kind, 1:])
    counts = kinds[:, found.ends] - kinds[:, found.starts]
    shape = (np.minimum(counts, 3) * 4 ** np.arange(5)[:, None]).sum(axis=0).astype(np.uint64)
    last = found.data[found.ends - 1].astype(np.uint64) if len(found.ends) else np.zeros(0, np.uint64)
    hashed = np.stack([found.hashes, mix(shape + np.uint64(1 << 20)), mix(last + np.uint64(1 << 21))]) % np.uint64(FEATURES)
    return Features(hashed.astype(np.int32), found.offsets)


@dataclass
class Model:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, found: Features) -> np.ndarray:
        """Probability of a grade above each threshold, one row per text."""
        return _logistic(found.means(self.weights[found.features])[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def fit(texts: pa.Array, grades: np.ndarray, n_grades: int, rounds: int = 80, rate: float = 0.5, shrink: float = 1e-2) -> Model:
    """Shared weights and ordered thresholds that maximise the likelihood of the grades (Adam on all texts at once).

    Grades count from 0 to ``n_grades - 1``.  Without rated texts, all grades are about equally likely for every text.
    """
    if not len(grades):
        return Model(np.zeros(FEATURES, np.float32), np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1)))
    found, n = features(texts), len(grades)
    lengths = np.diff(found.offsets)
    # Thresholds are kept in order as a first one and the logarithms of the steps between them.
    theta = np.zeros(FEATURES + n_grades - 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, cuts = theta[:FEATURES], theta[FEATURES:]
        steps = np.exp(cuts[1:])
        thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(steps)])
        value = found.means(weights[found.features])
        above = np.column_stack([np.ones(n), _logistic(value[:, None] - thresholds), np.zeros(n)])
        slopes = above * (1 - above)
        rows = np.arange(n)
        likely = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-9)
        by_value = -(slopes[rows, grades] - slopes[rows, grades + 1]) / likely / n
        by_cut = np.zeros((n, n_grades + 1))
        by_cut[rows, grades] += slopes[rows, grades] / likely / n
        by_cut[rows, grades + 1] -= slopes[rows, grades + 1] / likely / n
        by_threshold = by_cut.sum(axis=0)[1:-1]
        by_word = np.repeat(by_value / np.maximum(lengths, 1), lengths)
        gradient = np.concatenate([
            sum(np.bincount(x, by_word, FEATURES) for x in found.features) + shrink * weights / n,
            [by_threshold.sum()], by_threshold[::-1].cumsum()[::-1][1:] * steps,
        ])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    cuts = theta[FEATURES:]
    return Model(theta[:FEATURES].astype(np.float32), cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))]))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Fit a model to texts of ``docs`` by ``ratings`` ``(doc_id, grade)``, from a bounded sample (see ``fit_sample``)."""
    return fit_sample(docs, ratings, "grade", partial(fit, n_grades=n_grades), TRAIN_TEXTS, TRAIN_TEXT_BYTES, id_column, text_column)


def grade_texts(docs: DataFrame, model: Model, wanted: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, expected_grade, tail_probability)`` of every row's whole text; the latter is the chance of grade ``wanted`` or better.

    A text without words (null, empty or white space) has no evidence and gets what the thresholds alone
    say.  Repeated rows get equal results.  A null id stays null.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                ids, texts = batch.slice(at, 512).columns
                above = shared.value.above(features(texts))
                yield pa.record_batch([ids, pa.array(above.sum(axis=1)), pa.array(above[:, wanted - 1])], names=["doc_id", "expected_grade", "tail_probability"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(run, "doc_id long, expected_grade double, tail_probability double")
