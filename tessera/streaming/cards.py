"""Streaming jobs over the card transaction feed.

* :func:`start_txn_scoring` scores each transaction once as it arrives and
  appends it to a Parquet table (file sink, exactly once).
* :func:`start_alert_counts` keeps transactions, frauds, model alerts and
  amounts per event-time hour, accepting rows up to 37 hours late; updated
  window rows are appended to a changelog after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import apply_threshold, sigmoid
from tessera.operators.scoring import logit_terms, margin_expr
from tessera.plans.txn_reports import event_time
from tessera.session import job_dir
from tessera.sources.tables import CARD_FEATURES, read_table
from tessera.streaming.common import (
    instant_to_ntz,
    latest_per_key,
    ntz_to_instant,
    read_batches,
    run_to_end,
    stream_table,
    write_batch,
)

# Longest delay between a transaction and its arrival that must still count.
MAX_LATENESS = "38 hours"
ALERT_MODEL_ID = 1


def _scored(df: DataFrame, terms: dict[str, float]) -> DataFrame:
    m = margin_expr(terms, CARD_FEATURES)
    return df.withColumn("margin", m).withColumn("fraud_probability", sigmoid(F.col("margin"))).withColumn(
        "prediction", apply_threshold(F.col("fraud_probability"))
    )


def start_txn_scoring(spark: SparkSession, data_dir: str, terms: dict[str, float], output_path: str,
                      checkpoint: str, arrival_disorder: str = MAX_LATENESS, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score the card feed, emitting every ``txn_id`` once.

    Files may hold rows in any order of arrival as long as none arrived more than
    ``arrival_disorder`` before the newest one seen; later rows would be dropped.  Re-deliveries are
    identical rows, and the deduplication state is bounded by that window.
    """
    feed = stream_table(spark, data_dir, "card_txn", max_files_per_trigger)
    feed = feed.withColumn("_arrival", ntz_to_instant(F.col("arrived_at")))
    once = feed.withWatermark("_arrival", arrival_disorder).dropDuplicatesWithinWatermark(["txn_id"])
    out = _scored(once, terms).select("txn_id", "arrived_at", "margin", "fraud_probability", "prediction")
    writer = out.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_txn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored transactions from the streaming job (model 1), run to the end of the feed."""
    base = job_dir(spark, "stream_txn_scoring", data_dir)
    terms = logit_terms(read_table(spark, data_dir, "logit_models"), [ALERT_MODEL_ID])[ALERT_MODEL_ID]
    run_to_end(start_txn_scoring(spark, data_dir, terms, f"{base}/scored", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/scored")


WINDOW_COLUMNS = ["window_start", "transactions", "frauds", "alerts", "caught", "amount_total"]


def start_alert_counts(spark: SparkSession, data_dir: str, terms: dict[str, float], changelog: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly event-time counts with a 38-hour watermark; updated windows go to ``changelog``."""
    feed = stream_table(spark, data_dir, "card_txn", max_files_per_trigger).withColumn(
        "event_time", ntz_to_instant(event_time())
    )
    once = feed.withWatermark("event_time", MAX_LATENESS).dropDuplicatesWithinWatermark(["txn_id"])
    scored = _scored(once, terms)
    fraud, alert = F.col("Class") == 1, F.col("prediction") == 1.0
    counts = scored.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("frauds"),
        F.count_if(alert).alias("alerts"),
        F.count_if(fraud & alert).alias("caught"),
        F.sum("Amount").alias("amount_total"),
    ).select(instant_to_ntz(F.col("window.start")).alias("window_start"), *WINDOW_COLUMNS[1:])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changelog, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alert_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest value of every hourly window written to the changelog."""
    rows = read_batches(spark, changelog, ["window_start"])
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, transactions bigint, frauds bigint, "
                                         "alerts bigint, caught bigint, amount_total double")
    return latest_per_key(rows, ["window_start"]).select(*WINDOW_COLUMNS)


def stream_txn_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly alert counts from the streaming card feed, run to the end of the feed."""
    base = job_dir(spark, "stream_txn_alert_counts", data_dir)
    terms = logit_terms(read_table(spark, data_dir, "logit_models"), [ALERT_MODEL_ID])[ALERT_MODEL_ID]
    run_to_end(start_alert_counts(spark, data_dir, terms, f"{base}/changes", f"{base}/checkpoint"))
    return current_alert_counts(spark, f"{base}/changes")
