"""Land CSV extracts as the Parquet tables that the jobs read.

Each function reads one kind of CSV file (a path, folder or glob) and writes one table into a
data folder; every job can then run on that folder.  A table that is there already is not
replaced unless ``mode="overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.csv import CARD_CSV_FIELDS, TRIP_CSV_FIELDS, cast_strict, read_csv_positional, typed_trips
from tessera.sources.tables import SCHEMAS, table_path


def _land(df: DataFrame, data_dir: str, name: str, mode: str) -> None:
    """Write ``df`` with the table's declared columns; those that the file lacks are NULL."""
    schema = StructType.fromDDL(SCHEMAS[name])
    columns = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    df.select(*columns).write.mode(mode).parquet(table_path(data_dir, name))


def land_transactions(spark: SparkSession, path: str, data_dir: str, mode: str = "errorifexists") -> None:
    """Card transactions ``Time, V1..V28, Amount, Class``; an empty or non-numeric field fails the job.

    The file has no key, so every line is a transaction of its own and gets a ``txn_id``.
    """
    rows = cast_strict(read_csv_positional(spark, path, CARD_CSV_FIELDS), CARD_CSV_FIELDS)
    _land(rows.withColumn("txn_id", F.monotonically_increasing_id()), data_dir, "card_txn", mode)


def land_trips(spark: SparkSession, path: str, data_dir: str, mode: str = "errorifexists") -> None:
    """Labelled trips; a bad number becomes NULL, and the jobs drop such a trip."""
    _land(typed_trips(read_csv_positional(spark, path, TRIP_CSV_FIELDS)), data_dir, "taxi_trips", mode)


def land_upload(spark: SparkSession, path: str, data_dir: str, mode: str = "errorifexists") -> None:
    """Unlabelled trip requests, as raw numbered lines; each file is one upload, its first line the header.

    Lines are numbered within each block of a file that a task reads, and the blocks' counts give
    the offsets, so no task orders a whole file.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.monotonically_increasing_id().alias("position"),
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.count("*").alias("n"))
    offsets = blocks.select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("file", "block").orderBy("position"))
    numbered = lines.withColumn("within", within).join(offsets, ["file", "block"])
    _land(numbered.select("line", F.xxhash64("file").alias("upload_id"), (F.col("offset") + F.col("within")).alias("line_no"), "received_at"),
          data_dir, "trip_upload_lines", mode)
