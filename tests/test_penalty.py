import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import penalty
from tessera.plans.txn_reports import distinct_txn


def newton(x, y, w, penalty, rounds=100):
    """Intercept and coefficients of the penalised weighted logistic regression."""
    x, w = np.column_stack([np.ones(len(x)), x]), w / w.sum()
    ridge = penalty * np.diag([0.0, *[1.0] * (x.shape[1] - 1)])
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ beta)))
        beta = beta + np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (w * (y - p)) - ridge @ beta)
    return beta


def test_without_frauds_no_penalty_is_chosen(spark, data_root):
    rows = distinct_txn(spark, f"{data_root}/sf0.001").withColumn("Class", F.lit(0))
    measured, best = penalty.choose_penalty(rows, penalties=(0.0, 0.1))
    assert best is None and len(measured) == 10 and all(m[4] is None for m in measured)
