"""Fitting a small model to a bounded sample of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_sample(docs: DataFrame, labels: DataFrame, label: str, fit: Callable[[pa.Array, np.ndarray], Any], most_texts: int, most_bytes: int, id_column: str = "doc_id", text_column: str = "text") -> Any:
    """``fit(texts, labels)`` over at most ``most_texts`` labelled texts of at most ``most_bytes`` bytes each, run in one task.

    The sample is chosen by a hash of the ids, so it does not depend on the order of rows.  Rows without an id, text or
    label are left out; of an id that repeats, one row is used.  ``fit`` also gets to see an empty sample.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    known = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where(F.octet_length("text") <= most_bytes)
    sample = known.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), schema=pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())])).sort_by("doc_id")
        yield pa.record_batch([pa.array([pickle.dumps(fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy()))])], names=["model"])

    found = sample.select(F.col("doc_id").cast("long"), "text", "label").repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else fit(pa.array([], pa.string()), np.zeros(0, np.int32))
