"""Shared pieces of the streaming jobs: sources, idempotent sinks, runners.

Exactly-once output comes from two standard patterns:

* append-only results go to the Parquet file sink, whose commit log makes
  every micro-batch visible exactly once, even after a restart;
* results that update keys (running aggregates, merged tables) are appended
  with ``foreachBatch`` to a changelog partitioned by batch id.  A batch
  replayed after a failure recomputes the same rows for the same batch id, so
  readers drop such repeats by (key, batch id) and take, per key, the row of
  the highest batch id.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tessera.sources.tables import SCHEMAS

BATCH_COL = "batch_id"


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(col):
    """A zone-less timestamp read as UTC, as the zone-aware timestamp watermarks need.

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), col))


def instant_to_ntz(col):
    """Inverse of :func:`ntz_to_instant`."""
    return _epoch_ntz() + F.make_dt_interval(secs=(F.unix_micros(col) / F.lit(1_000_000)).cast("decimal(18,6)"))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``data_dir`` with its declared schema.

    The table may be a single ``name.parquet`` file in ``data_dir`` or a folder
    ``name.parquet/`` of part files; new part files are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The trailing glob matches the single file as well as the folder, whose part files are listed.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Append ``df`` as batch ``batch_id`` of the changelog at ``root``."""
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(BATCH_COL).parquet(root)


def read_batches(spark: SparkSession, root: str, keys: list[str], upto: int | None = None,
                 before: int | None = None) -> DataFrame | None:
    """Rows of a changelog, one per (key, batch id); ``None`` if nothing was written yet.

    Without ``keys`` the rows of replayed batches repeat, for readers to which that makes no difference.
    ``upto`` keeps batches ``<= upto`` and ``before`` batches ``< before``.
    """
    try:
        df = spark.read.parquet(root)
    except AnalysisException as error:
        # No folder yet, or one to which only empty batches were written.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if BATCH_COL not in df.columns:
        return None
    if upto is not None:
        df = df.filter(F.col(BATCH_COL) <= upto)
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    return df.dropDuplicates([*keys, BATCH_COL]) if keys else df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row from the highest batch id (the current value)."""
    best = df.groupBy(*keys).agg(F.max(BATCH_COL).alias("_b"))
    return df.join(best, [*keys]).filter(F.col(BATCH_COL) == F.col("_b")).drop("_b", BATCH_COL)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
