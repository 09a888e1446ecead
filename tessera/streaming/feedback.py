"""How good fraud alerts were, once the fraud reports are in.

Transactions are scored as they arrive; a report of fraud may follow up to three days
later.  :func:`start_fraud_feedback` joins the two streams and writes every transaction once: as soon as
its report is there, or without one when none can come any more.  State is kept only that long.

Time moves on with the slower of the two streams, so it doesn't matter which one runs
ahead.  A stream that has nothing to tell still has to say how late it is: a row without ``txn_id`` is
such a time mark.  After a restart, time moves on once both streams have brought a row or a mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import apply_threshold, sigmoid
from tessera.operators.metrics import confusion_counts, with_binary_metrics
from tessera.operators.scoring import margin_expr
from tessera.sources.tables import CARD_FEATURES
from tessera.streaming.common import ntz_to_instant

#: A transaction without a report so long after its arrival is genuine.
REPORT_HOURS = 72
#: Rows of one stream may be so much older than the newest one before them.
DISORDER = "1 hour"
FEEDBACK_COLUMNS = ["txn_id", "arrived_at", "fraud_probability", "prediction", "reported_at"]


def start_fraud_feedback(transactions: DataFrame, reports: DataFrame, terms: dict[str, float], output_path: str,
                         checkpoint: str, disorder: str = DISORDER, available_now: bool = True) -> StreamingQuery:
    """Score the stream ``transactions`` and join it with the stream ``reports`` ``(txn_id, reported_at)``.

    ``transactions`` has ``txn_id``, ``arrived_at`` and the features that ``terms`` weigh.  Repeated rows of either stream
    count once.  Results are appended to Parquet files at ``output_path``; read them with :func:`fraud_feedback`.
    """
    probability = sigmoid(margin_expr(terms, CARD_FEATURES))
    scored = transactions.select("txn_id", "arrived_at", probability.alias("fraud_probability"), ntz_to_instant(F.col("arrived_at")).alias("arrival"))
    scored = scored.withWatermark("arrival", disorder).dropDuplicatesWithinWatermark(["txn_id"])
    told = reports.select(F.col("txn_id").alias("reported_txn"), "reported_at", ntz_to_instant(F.col("reported_at")).alias("report"))
    told = told.withWatermark("report", disorder).dropDuplicatesWithinWatermark(["reported_txn"])
    in_time = (F.col("report") >= F.col("arrival")) & (F.col("report") <= F.col("arrival") + F.expr(f"INTERVAL {REPORT_HOURS} HOURS"))
    joined = scored.join(told, (F.col("txn_id") == F.col("reported_txn")) & in_time, "left_outer")
    out = joined.withColumn("prediction", apply_threshold(F.col("fraud_probability"))).select(FEEDBACK_COLUMNS)
    writer = out.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def fraud_feedback(spark: SparkSession, output_path: str) -> DataFrame:
    """Every settled transaction with its score and, if it was fraud, the time of the report."""
    return spark.read.parquet(output_path).where("txn_id IS NOT NULL")


def alert_quality(feedback: DataFrame) -> DataFrame:
    """Counts, precision and recall of the alerts among settled transactions, as one row."""
    labelled = feedback.withColumn("fraud", F.col("reported_at").isNotNull().cast("int"))
    return with_binary_metrics(confusion_counts(labelled, label="fraud"))
