"""Corpus jobs over a folder of Parquet tables, one function of ``(spark, data_dir)`` each.

They run the operators of this package with production settings over whole tables.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, collocations, decontamination, embedding_dedup, language_model, line_dedup, mixing, quality, sharding, simhash, toxicity, web_archive
from tessera.llm.staging import new_folder, stage

SHARDS = 8
TOXIC = 0.7
SIMHASH_WORDS, SIMHASH_BITS = 4, 4


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a bigram model learned from four fifths of them, one of which tunes the mixture."""
    part = F.when(_fold(5) == 1, language_model.HELD_OUT).when(_fold(5) == 2, language_model.TUNE).otherwise(language_model.TRAIN)
    return language_model.score_texts(_table(spark, data_dir, "documents"), part)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints differ in few bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def text_measures(size: str, checksum: str) -> dict[str, Column]:
    """Columns with the bytes that a newline-terminated text takes in a shard, and with its checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return {size: (F.octet_length(text) + 1).cast("long"), checksum: F.crc32(text.cast("binary"))}


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, place within the shard and virtual slot of every document, by nearly equal bytes."""
    measured = _table(spark, data_dir, "documents").withColumns(text_measures("size", "text_crc32"))
    sized = stage(measured.select(F.col("doc_id").cast("long").alias("doc_id"), "size", "text_crc32"), "shard-sizes")
    placed = sharding.shard_rows(sized, "size", ["doc_id", "text_crc32"], SHARDS, new_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_items(_table(spark, data_dir, "benchmark"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and list their records."""
    archives = web_archive.write_archives(_table(spark, data_dir, "pages"), new_folder(spark, "web-archives"))
    return web_archive.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely to be worth keeping.

    Reviewers' two marks make three grades: 0 for poor text, 1 for well-formed text that is toxic, 2 for text without fault.
    """
    docs = _table(spark, data_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    ratings = _table(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", grade.alias("grade"))
    graded = quality.grade_texts(docs, quality.train(docs, ratings, n_grades=3), wanted=1)
    return graded.withColumn("selected", F.col("tail_probability") >= 0.5)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    sized = _table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("unit"), "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(stage(sized, "document-words"))
    return mixed.select(F.col("unit").alias("doc_id"), "source", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more; the smallest id of each group is kept."""
    found = embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of every document after lines that an earlier document has are gone."""
    return line_dedup.digests(line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents")))


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.Model:
    """The toxicity model learned from two thirds of the labels."""
    labels = _table(docs.sparkSession, data_dir, "labels").where(_fold(3) != 1)
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, and the verdict."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_texts(docs, toxicity_model(docs, data_dir))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def _coding_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, decoded = batch.column("token_ids"), batch.column("decoded")
        digests = [pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in column]) for column in (byte_pairs.packed(ids), decoded)]
        yield pa.record_batch([batch.column("doc_id"), ids.value_lengths().cast(pa.int64()), *digests], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to.

    The vocabulary is the multilingual one in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    coded = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, ranks), ranks)
    return coded.mapInArrow(_coding_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words per language that belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
