"""Choosing the weighted fraud model's penalty by cross-validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from statistics import mean

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import keyed_hash
from tessera.operators.cards import raw_terms
from tessera.operators.learners import fit_logistic, model_table
from tessera.operators.metrics import auc_exact
from tessera.operators.scoring import score_logit
from tessera.plans.fraud import FEATURES, weighted_training_set
from tessera.plans.txn_reports import distinct_txn
from tessera.session import job_dir
from tessera.sources.sinks import store_model

PENALTIES = (0.0, 0.001, 0.01, 0.1)
FOLDS = 5
RESULT_SCHEMA = "penalty double, fold int, train_rows bigint, test_rows bigint, auc double, chosen boolean"


def _fit(rows: DataFrame, penalties, parallelism: int) -> dict[float, dict[str, float]] | None:
    """One model for raw features per penalty; scales and class weights come from ``rows``.  ``None`` if a class is absent."""
    table, n, stds = weighted_training_set(rows)
    if rows.select("Class").distinct().count() < 2:
        return None
    table = table.select("Class", "balanced_weight", *FEATURES).cache()
    try:
        table.count()  # so that fits at the same time do not each compute the table
        fit = inheritable_thread_target(rows.sparkSession)(lambda penalty: fit_logistic(table, FEATURES, "Class", weight="balanced_weight", rows=n, penalty=penalty))
        with ThreadPoolExecutor(parallelism) as pool:
            return {penalty: raw_terms(terms, stds) for penalty, terms in zip(penalties, pool.map(fit, penalties))}
    finally:
        table.unpersist()


def choose_penalty(rows: DataFrame, penalties=PENALTIES, folds: int = FOLDS, parallelism: int = 4) -> tuple[list[tuple], float | None]:
    """Measure every penalty on every fold; returns the result rows and the best penalty.

    ``rows`` are distinct transactions.  A fold's models are fitted to the other folds and scored together in one pass.  The best penalty has the
    highest mean AUC over the folds that have one, at equal means the smaller one wins; it is ``None`` if no fold has an AUC.
    """
    rows = rows.select("txn_id", "Time", "Class", *FEATURES, F.pmod(keyed_hash("42/cv", F.col("txn_id")), F.lit(folds)).cast("int").alias("fold")).cache()
    try:
        sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
        measured = []
        for fold in range(folds):
            models = _fit(rows.where(F.col("fold") != fold), penalties, parallelism)
            areas = {}
            if models:
                scored = score_logit(rows.where(F.col("fold") == fold), dict(enumerate(models.values())), FEATURES, keep=("Class",))
                areas = {r["model_id"]: r["auc"] for r in auc_exact(scored, "fraud_probability", by=("model_id",)).collect()}
            test = sizes.get(fold, 0)
            measured += [(penalty, fold, sum(sizes.values()) - test, test, areas.get(i)) for i, penalty in enumerate(penalties)]
    finally:
        rows.unpersist()
    means = {p: mean(own) for p in penalties if (own := [m[4] for m in measured if m[0] == p and m[4] is not None])}
    return measured, min(means, key=lambda p: (-means[p], p), default=None)


def fraud_penalty_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of every penalty on every fold; the best penalty's model of all transactions is stored under this job's folder."""
    txn = distinct_txn(spark, data_dir)
    measured, best = choose_penalty(txn)
    if best is not None:
        terms = _fit(txn, [best], 1)[best]
        store_model(model_table(spark, terms, FEATURES, 1, f"penalty {best}"), job_dir(spark, "fraud_penalty_cv", data_dir))
    return spark.createDataFrame([(*m, m[0] == best) for m in measured], RESULT_SCHEMA)
