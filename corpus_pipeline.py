"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and gets what its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from tessera.llm.staging import fresh_name, new_folder, stage, with_row_ids
from tessera.session import broadcast_if_small

#: Row numbers are sent to every executor up to this many (a few dozen megabytes).
SMALL = 1_000_000


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are likely to be toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, data_dir), queries.TOXIC)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows, row_id = with_row_ids(docs, "numbered")
    found = simhash.near_duplicates(rows, queries.SIMHASH_WORDS, queries.SIMHASH_BITS, id_column=row_id)
    surplus = stage(found.where("doc_id <> component_id").select(F.col("doc_id").alias(row_id)), "surplus")
    return rows.join(broadcast_if_small(surplus, SMALL), row_id, "left_anti").select(docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, queries.benchmark_items(spark, data_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    rows, row_id = with_row_ids(docs, "numbered")
    sized = stage(rows.select(F.col(row_id).alias("unit"), "source", mixing.word_count("text").alias("size")), "document-words")
    copies = fresh_name(rows, "copies")
    repeats = stage(mixing.mix_sources(sized).where("repeats > 0").select(F.col("unit").alias(row_id), F.sequence(F.lit(1), F.col("repeats").cast("int")).alias(copies)), "repeats")
    return rows.join(broadcast_if_small(repeats, SMALL), row_id).withColumn(copies, F.explode(copies)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in shards of nearly equal bytes: all their columns, with ``shard`` and the ``place`` within it.

    If documents have a column of such a name, it stays and the new one's name gets an underscore.
    """
    size, checksum = fresh_name(docs, "size"), fresh_name(docs, "text_crc32")
    sized = docs.withColumns(queries.text_measures(size, checksum))
    placed = sharding.shard_rows(sized, size, ["doc_id", checksum], queries.SHARDS, new_folder(spark, "slot-map"))
    return placed.select(*docs.columns, *placed.columns[-2:])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result to the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name)
    return docs
