"""Toxicity of texts by multiple-instance learning.

Labels say whether a text is toxic, not which sentence makes it so.  Each sentence gets a
probability from hashed word features, and a text is toxic unless all its
sentences are harmless (noisy-or).  Weights are fitted to the labels of whole texts, so
the sentence probabilities that come out of it point at the offending sentences.

Length alone makes no text toxic: the chance that a text is toxic without any evidence counts once
per text, and weak evidence adds up only as far as there is more of it than clean texts of that length have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import fit_sample
from tessera.llm.textops import NON_ALPHANUMERIC, words

FEATURES = 1 << 18
#: A word's features: itself and its first bytes, so that inflected forms share weight.
PREFIXES = (4, 6)
#: The model is fitted to at most so many labelled texts, none longer than so many bytes.
TRAIN_TEXTS, TRAIN_TEXT_BYTES = 8_000, 1 << 20
#: Sentences may have so many times the mean evidence of clean training texts before it adds up; unseen clean texts have up to about 1.5 times.
ORDINARY = 3

SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Sentences:
    """Hashed features of a column's sentences; every text has at least one, which may be without words."""

    features: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    spans: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` (one per feature and word) over each sentence."""
        total = np.concatenate([[0.0], np.cumsum(values.sum(axis=0, dtype=np.float64))])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def sentences(texts: pa.Array) -> Sentences:
    found = words(texts, NON_ALPHANUMERIC, PREFIXES)
    features = np.stack([found.hashes, *found.prefixes.values()]) % np.uint64(FEATURES)
    text_of = np.searchsorted(found.text_starts, found.starts, side="right") - 1
    part = np.searchsorted(np.flatnonzero(SENTENCE_ENDS[found.data]), found.starts)
    begins = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
    ends = np.append(begins[1:], len(part))[: len(begins)]
    wordless = np.flatnonzero(np.diff(found.offsets) == 0)
    at = np.searchsorted(text_of[begins], wordless)
    spans = np.stack([found.starts[begins], found.ends[ends - 1]], axis=1) - found.text_starts[text_of[begins]][:, None]
    return Sentences(features.astype(np.int32), np.append(np.insert(begins, at, found.offsets[wordless]), len(part)), np.insert(text_of[begins], at, wordless), np.insert(spans, at, 0, axis=0))


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    #: Evidence a sentence that clean texts have as well.
    ordinary: float = 0.0

    def sentence_odds(self, found: Sentences) -> np.ndarray:
        return found.sums(self.weights[found.features]) + self.bias


def evidence(odds: np.ndarray, bias: float) -> np.ndarray:
    """How much each sentence adds to ``-log(1 - score)`` of its text, beyond what a sentence without evidence would."""
    return np.logaddexp(0, odds) - np.logaddexp(0, bias)


def combine(odds: np.ndarray, text: np.ndarray, n: int, bias: float = -np.inf, ordinary: float = 0.0) -> np.ndarray:
    """Noisy-or of sentence log odds: one minus the probability that every sentence is harmless.

    ``bias``, the log odds without evidence, counts once per text.  Of each sentence's evidence ``ordinary`` is taken
    off before it adds up, but a text never has less than its strongest sentence.
    """
    found, strongest = evidence(odds, bias), np.zeros(n)
    np.maximum.at(strongest, text, found)
    return -np.expm1(-np.logaddexp(0, bias) - np.maximum(strongest, np.bincount(text, found - ordinary, n)))


def fit(texts: pa.Array, labels: np.ndarray, rounds: int = 60, rate: float = 0.2, penalty: float = 0.1, least_texts: int = 3) -> Model:
    """Weights that maximise the likelihood of the texts' labels less ``penalty`` times their sum.

    Weights are never negative: words can give a text away but not clear it.  With the penalty,
    most of them are 0, which keeps the model from learning single texts by heart; features of
    fewer than ``least_texts`` texts are left out for the same reason.  Without labels nothing is toxic.
    """
    if not len(labels):
        return Model(np.zeros(FEATURES, np.float32), -10.0)
    found, n = sentences(texts), len(labels)
    lengths = np.diff(found.starts)
    word_text = np.repeat(found.text, lengths)
    spread = np.zeros(FEATURES, np.int64)
    for x in found.features:
        pairs = np.sort(x.astype(np.int64) * n + word_text)
        spread += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // n, minlength=FEATURES)
    used = spread >= least_texts
    theta, first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    theta[-1] = -5.0
    for step in range(1, rounds + 1):
        odds = found.sums(theta[found.features]) + theta[-1]
        score = np.clip(combine(odds, found.text, n, theta[-1]), 1e-9, 1)
        # The slope of a text's loss by a sentence's log odds: the sentence's probability, times how far the label is off.
        off = np.where(labels == 1, -(1 - score) / score, 1.0)
        slope = off[found.text] * np.exp(-np.logaddexp(0, -odds))
        surplus = off @ (np.bincount(found.text, minlength=n) - 1) * np.exp(-np.logaddexp(0, -theta[-1]))  # the bias counts once per text
        by_word = np.repeat(slope, lengths)
        gradient = np.append((sum(np.bincount(x, by_word, FEATURES) for x in found.features) + penalty) * used, slope.sum() - surplus)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        np.maximum(theta[:-1], 0, out=theta[:-1])
    clean = evidence(found.sums(theta[found.features]) + theta[-1], theta[-1])[labels[found.text] == 0]
    return Model(theta[:-1].astype(np.float32), float(theta[-1]), ORDINARY * float(clean.mean()) if len(clean) else 0.0)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Fit a model to texts of ``docs`` by ``labels`` ``(doc_id, toxic)``, from a bounded sample (see ``fit_sample``)."""
    return fit_sample(docs, labels, "toxic", fit, TRAIN_TEXTS, TRAIN_TEXT_BYTES, id_column, text_column)


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic, in pieces of a few hundred texts."""
    out = [np.zeros(0)]
    for at in range(0, len(texts), 512):
        piece = texts.slice(at, 512)
        found = sentences(piece)
        out.append(combine(model.sentence_odds(found), found.text, len(piece), model.bias, model.ordinary))
    return np.concatenate(out)


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row: the probability that its whole text is toxic.

    A text without words (null, empty or punctuation) is one sentence without evidence.  Repeated
    rows get equal scores.  A null id stays null.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scores(batch.column(1), shared.value))], names=["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay as they are."""
    shared, position = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(position), shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)


def offending_sentences(docs: DataFrame, model: Model, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, start, end, score, sentence)`` of every sentence that scores ``threshold`` or more; ``start`` and ``end`` count UTF-8 bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                ids, texts = batch.slice(at, 512).columns
                found = sentences(texts)
                score = np.exp(-np.logaddexp(0, -shared.value.sentence_odds(found)))
                hit = np.flatnonzero(score >= threshold)
                spans = found.spans[hit]
                raw = [(texts[int(i)].as_py() or "").encode()[a:b].decode("utf-8", "replace") for i, (a, b) in zip(found.text[hit], spans)]
                yield pa.record_batch([ids.take(pa.array(found.text[hit])), pa.array(spans[:, 0]), pa.array(spans[:, 1]), pa.array(score[hit]), pa.array(raw, pa.string())], names=["doc_id", "start", "end", "score", "sentence"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(run, "doc_id long, start long, end long, score double, sentence string")
