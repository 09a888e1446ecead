"""Running trip-duration moments per pickup hour over the trip table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import hour_of_day
from tessera.operators.trips import with_grid_parts
from tessera.session import job_dir
from tessera.streaming.common import latest_per_key, read_batches, run_to_end, stream_table, write_batch

HOUR_COLUMNS = ["hour", "trips", "sum_duration", "sum_sq_duration", "mean_duration"]


def start_duration_stats(spark: SparkSession, data_dir: str, changelog: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Trips, exact duration sums and mean per pickup hour, counting each trip id once.

    Rows are kept by the grid recipe's rules (stateless per row); repeats of
    an id are dropped with keyed state (trip ids have no event-time bound, so
    this state grows with the number of distinct trips; use the RocksDB state
    store for large feeds).  Updated hours are appended to ``changelog``.
    """
    trips = stream_table(spark, data_dir, "taxi_trips", max_files_per_trigger)
    kept = with_grid_parts(trips).filter(F.col("reject_reason").isNull())
    once = kept.dropDuplicates(["id"])
    y = F.col("trip_duration").cast("decimal(38,0)")
    stats = once.groupBy(hour_of_day(F.col("pickup_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(y).alias("_s"), F.sum(y * y).alias("_s2")
    ).select(
        "hour",
        F.col("trips").cast("bigint"),
        F.col("_s").cast("bigint").alias("sum_duration"),
        F.col("_s2").cast("bigint").alias("sum_sq_duration"),
        (F.col("_s").cast("double") / F.col("trips")).alias("mean_duration"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changelog, batch_id)

    writer = stats.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_duration_stats(spark: SparkSession, changelog: str) -> DataFrame:
    rows = read_batches(spark, changelog, ["hour"])
    if rows is None:
        return spark.createDataFrame([], "hour int, trips bigint, sum_duration bigint, sum_sq_duration bigint, "
                                         "mean_duration double")
    return latest_per_key(rows, ["hour"]).select(*HOUR_COLUMNS)


def stream_trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour duration moments from the streaming trip table, run to the end of the input."""
    base = job_dir(spark, "stream_trip_duration_stats", data_dir)
    run_to_end(start_duration_stats(spark, data_dir, f"{base}/changes", f"{base}/checkpoint"))
    return current_duration_stats(spark, f"{base}/changes")
