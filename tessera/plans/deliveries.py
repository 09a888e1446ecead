"""Card transactions that arrive as one CSV delivery a day.

A labelled delivery trains the weighted fraud model; later deliveries, which have no
labels yet, are scored with the stored model.  Scores are published per delivery: a
rerun writes a new set beside the old one, and readers get the newest complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators.cards import distinct_transactions, raw_terms, require_valid_features
from tessera.operators.learners import fit_logistic, model_table
from tessera.operators.scoring import logit_terms, score_one_logit
from tessera.plans.fraud import FEATURES, weighted_training_set
from tessera.sources.csv import cast_strict
from tessera.sources.sinks import load_model, store_model, write_csv

MODEL_ID = 1
SCORE_COLUMNS = ["txn_id", "Time", "Amount", "fraud_probability", "prediction"]
SCORE_SCHEMA = "txn_id bigint, Time double, Amount double, fraud_probability double, prediction double"


def read_delivery(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Distinct transactions of a CSV delivery, its columns found by header name.

    A missing column, a line of another length, and an empty, unparsable or non-finite field fail the job.
    """
    wanted = ["txn_id", "Time", *FEATURES, *(["Class"] if labelled else [])]
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    header = reader.csv(path).columns
    missing = [c for c in wanted if c not in header]
    if missing:
        raise ValueError(f"the delivery lacks the columns {', '.join(missing)}")
    fields = reader.schema(StructType([StructField(c, StringType()) for c in header])).option("enforceSchema", False).csv(path)
    numbers = wanted[1:]
    typed = cast_strict(fields, numbers).withColumn("txn_id", F.trim("txn_id").cast("bigint")).select(wanted)
    require_valid_features(typed, ["txn_id", *numbers])
    return distinct_transactions(typed.withColumn("Class", F.col("Class").cast("int")) if labelled else typed)


def train_on_delivery(spark: SparkSession, path: str, model_root: str) -> dict[str, float]:
    """Fit the weighted fraud model to a whole labelled delivery and store it for raw rows under ``model_root``.

    With only one class in the delivery, the stored model gives every transaction that class.
    """
    rows = read_delivery(spark, path, labelled=True).cache()
    try:
        table, n, stds = weighted_training_set(rows)
        frauds = rows.where("Class = 1").count()
        if n == 0:
            raise ValueError("the delivery has no transactions to learn from")
        if 0 < frauds < n:
            terms = raw_terms(fit_logistic(table, FEATURES, "Class", weight="balanced_weight", rows=n), stds)
        else:
            terms = {"intercept": float("inf") if frauds else float("-inf"), **dict.fromkeys(FEATURES, 0.0)}
    finally:
        rows.unpersist()
    store_model(model_table(spark, terms, FEATURES, MODEL_ID, "delivery"), model_root)
    return terms


def score_delivery(spark: SparkSession, path: str, model_root: str, scores_root: str) -> DataFrame:
    """Score an unlabelled delivery with the model stored last, publish the scores as CSV and return them."""
    terms = logit_terms(load_model(spark, model_root))[MODEL_ID]
    scored = score_one_logit(read_delivery(spark, path, labelled=False), terms, FEATURES)
    publish_scores(scored.select(SCORE_COLUMNS), scores_root)
    return published_scores(spark, scores_root)


def publish_scores(scores: DataFrame, root: str) -> None:
    """Write ``scores`` as CSV with a header under ``root``; they count from the moment they are complete."""
    folder = uuid.uuid4().hex
    write_csv(scores, f"{root}/sets/{folder}", single_file=False)
    done = scores.sparkSession.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at"))
    done.write.mode("append").parquet(f"{root}/published")


def published_scores(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete set of scores under ``root``."""
    newest = spark.read.parquet(f"{root}/published").agg(F.max_by("folder", F.struct("published_at", "folder"))).first()[0]
    return spark.read.schema(SCORE_SCHEMA).option("header", True).csv(f"{root}/sets/{newest}")
