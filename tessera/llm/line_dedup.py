"""Removal of lines that repeat across documents.

Lines are compared by key: stripped of ASCII white space at both ends, ``A-Z``
lower-cased.  A key found in so many documents or more stays only in the one with the
smallest id.  Only 128-bit hashes of keys are shuffled, once per document; a line that
every third document holds is added up before the shuffle, and its documents are found
without one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage

WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Keys that make up more than one in so many of all are sent to every executor; there can't be more of them than this.
VERY_COMMON = 10_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key, or None if the key has fewer than ``min_chars`` code points."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _text(value: pa.Scalar) -> bytes:
    return value.as_buffer().to_pybytes() if value.is_valid else b""


def _line_hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                own = {line_key(x, min_chars) for x in _text(text).split(b"\n")} - {None}
                found += own
                ids += [doc_id] * len(own)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])], names=["doc_id", "a", "b"])

    return run


def _keep(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, repeated in zip(batch.column("text").cast(pa.large_binary()), batch.column("repeated")):
                parts = _text(text).split(b"\n")
                kept = parts
                if repeated.is_valid:
                    halves = np.array([(x["a"], x["b"]) for x in repeated.as_py()], np.int64)
                    gone = {x.tobytes() for x in halves}
                    kept = [x for x in parts if line_key(x, min_chars) not in gone]
                texts.append(b"\n".join(kept))
                lines.append(len(parts))
                dropped.append(len(parts) - len(kept))
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.binary()).view(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return run


def common_lines(keys: DataFrame, min_docs: int, ids_repeat: bool) -> DataFrame:
    """``(a, b, first, n_docs)`` of every key that ``min_docs`` or more documents hold, ``first`` being the smallest id of these.

    ``keys`` has a row for each key of each row of documents; if ids repeat, each key first counts once per id.
    """
    once = keys.distinct() if ids_repeat else keys
    return once.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` with each document's remaining lines joined in their order.

    A line goes if its key has at least ``min_chars`` code points, at least ``min_docs`` documents hold the key,
    and one of them has a smaller id.  Shorter lines always stay.

    A null text is one empty line.  Rows without an id neither count nor lose lines.
    Repeated rows are one document, and each row keeps the same lines.  A document that loses all lines gets
    an empty text.  Bytes that are not UTF-8 stay as they are.  An empty table gives no rows.  Other columns are not
    read, whatever their names.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    known = docs.where("doc_id IS NOT NULL")
    keys = stage(known.mapInArrow(_line_hashes(min_chars), "doc_id long, a long, b long"), "line-keys")
    ids_repeat = not known.groupBy("doc_id").count().where("count > 1").isEmpty()
    common = stage(common_lines(keys, max(2, min_docs), ids_repeat), "common-lines")
    often = F.col("n_docs") * VERY_COMMON > keys.count()
    very_common = F.broadcast(common.where(often))
    repeated = keys.join(very_common, ["a", "b"]).union(keys.join(very_common, ["a", "b"], "left_anti").join(common.where(~often), ["a", "b"]))
    repeated = repeated.where("doc_id > first").groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("repeated"))
    return docs.join(repeated, "doc_id", "left").mapInArrow(_keep(min_chars), "doc_id long, text string, n_lines long, n_dropped long")


def digests(kept: DataFrame) -> DataFrame:
    """The kept texts of ``drop_repeated_lines`` as SHA-256, for comparing runs without moving texts."""
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
