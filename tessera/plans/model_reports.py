"""Scoring and evaluation with the stored fraud and trip models.

The logistic models are read from a long coefficient table and the trees from
a node table; each becomes a native expression and every transaction or trip
fans out to one row per model, so all models share one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as M
from tessera.operators.cards import class_counts
from tessera.operators.sampling import train_test
from tessera.operators.scoring import logit_terms, score_logit, score_trees, tree_nodes
from tessera.operators.trips import grid_features
from tessera.plans.txn_reports import distinct_txn
from tessera.sources.tables import CARD_FEATURES, read_table

MODEL_KEY = ["model_id"]


def _scored_txn(spark: SparkSession, data_dir: str, test_only: bool, model_ids=None) -> DataFrame:
    txn = distinct_txn(spark, data_dir)
    if test_only:
        _, txn = train_test(txn, "txn_id")
    models = logit_terms(read_table(spark, data_dir, "logit_models"), model_ids)
    return score_logit(txn, models, CARD_FEATURES, keep=("txn_id", "Class"))


def _scored_trips(spark: SparkSession, data_dir: str, test_only: bool, keep_extra=()) -> DataFrame:
    trips = grid_features(read_table(spark, data_dir, "taxi_trips"))
    if test_only:
        _, trips = train_test(trips, "id")
    models = tree_nodes(read_table(spark, data_dir, "tree_models"))
    scored = score_trees(trips, models, keep=("id", "label", *keep_extra))
    return scored.withColumn("residual", F.col("label") - F.col("prediction"))


def score_txn_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, fraud probability and predicted class of every transaction under every model."""
    return _scored_txn(spark, data_dir, test_only=False).select(
        "model_id", "txn_id", "Class", "margin", "fraud_probability", "prediction"
    )


def score_trips_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, prediction and residual of every valid trip under every stored tree."""
    return _scored_trips(spark, data_dir, test_only=False).select(
        "model_id", "id", "leaf_node", "prediction", "label", "residual"
    )


def txn_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact holdout ROC area per model, ties counting one half."""
    return M.auc_exact(_scored_txn(spark, data_dir, True), "margin", "Class", MODEL_KEY)


def txn_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC area per model from a curve of at most 1000 points."""
    return M.auc_binned(_scored_txn(spark, data_dir, True), "margin", "Class", MODEL_KEY, num_bins=1000)


def txn_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC curve per model, one point per distinct margin."""
    return M.roc_curve(_scored_txn(spark, data_dir, True), "margin", "Class", MODEL_KEY)


def txn_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-share-weighted precision and recall per model."""
    counts = M.confusion_counts(_scored_txn(spark, data_dir, True), "prediction", "Class", MODEL_KEY)
    return M.with_class_metrics(counts).select("model_id", "test_rows", "accuracy", "weighted_precision",
                                               "weighted_recall")


def txn_fraud_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and fraud-class precision, recall and F1 per model."""
    counts = M.confusion_counts(_scored_txn(spark, data_dir, True), "prediction", "Class", MODEL_KEY)
    return M.with_binary_metrics(counts).select("model_id", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def txn_weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-weighted logistic loss per model on the holdout."""
    neg, pos = class_counts(distinct_txn(spark, data_dir))
    pos_weight = neg / pos if pos else None
    scored = _scored_txn(spark, data_dir, True)
    loss = M.weighted_log_loss(scored, "margin", "Class", F.lit(pos_weight).cast("double"), MODEL_KEY)
    return loss.select("model_id", F.lit(pos_weight).cast("double").alias("pos_weight"),
                       F.col("rows").cast("bigint").alias("test_rows"), "log_loss")


def txn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at thresholds 0.05 .. 0.95 per model."""
    sweep = M.threshold_sweep(_scored_txn(spark, data_dir, True), "fraud_probability", "Class", MODEL_KEY, steps=20)
    return sweep.select("model_id", F.col("k").cast("int"), F.col("threshold").cast("double"), "tp", "fp", "fn", "tn",
                        "precision", "recall")


def txn_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed fraud rate in ten bins per model."""
    return M.calibration_bins(_scored_txn(spark, data_dir, True), "fraud_probability", "Class", MODEL_KEY, bins=10)


def trip_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE, MAE and R2 per stored tree."""
    return M.regression_metrics(_scored_trips(spark, data_dir, True), "prediction", "label", MODEL_KEY).select(
        "model_id", "n", "rmse", "mae", "r2"
    )


def trip_residuals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual bias and RMSE per stored tree and pickup hour over all valid trips."""
    scored = _scored_trips(spark, data_dir, False, keep_extra=("hour",))
    return scored.groupBy("model_id", F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
    )


def preview_txn_predictions(spark: SparkSession, data_dir: str, model_id: int = 3, n: int = 5) -> DataFrame:
    """The stored mini-batch model's predictions for the five smallest test txn ids.

    A top-k: each partition keeps its own smallest keys before the final merge.
    """
    scored = _scored_txn(spark, data_dir, True, model_ids=[model_id])
    return scored.orderBy("txn_id").limit(n).select("txn_id", "Class", "fraud_probability", "prediction")


def amount_band(col):
    """Band of an amount: exact zero, below one, exactly one (where fraud clusters), then decades."""
    return (
        F.when(col == 0.0, "0.00")
        .when(col < 1.0, "(0, 1)")
        .when(col == 1.0, "1.00")
        .when(col < 10.0, "(1, 10)")
        .when(col < 100.0, "[10, 100)")
        .when(col < 1000.0, "[100, 1000)")
        .otherwise(">= 1000")
    )


def txn_amount_bands(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Fraud rate and the stored model's alert rate per amount band over all distinct transactions."""
    txn = distinct_txn(spark, data_dir)
    models = logit_terms(read_table(spark, data_dir, "logit_models"), [model_id])
    joined = score_logit(txn, models, CARD_FEATURES, keep=("txn_id", "Class", "Amount"))
    fraud, alert = F.col("Class") == 1, F.col("prediction") == 1.0
    return joined.groupBy(amount_band(F.col("Amount")).alias("band")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("frauds"),
        F.avg(fraud.cast("double")).alias("fraud_rate"),
        F.avg(alert.cast("double")).alias("alert_rate"),
        F.avg("Amount").alias("mean_amount"),
    )
