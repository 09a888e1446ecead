import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics as M


def _pairs_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_tiny_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "s double, Class int")
    assert M.auc_exact(df, "s").first()["auc"] == 0.875


def test_auc_exact_and_binned_against_pairs(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.gauss(0, 1) + (1.2 if y else 0), 2), y) for y in [int(rnd.random() < 0.1) for _ in range(3000)]]
    df = spark.createDataFrame(rows, "s double, Class int").withColumn("m", F.lit(1))
    want = _pairs_auc(rows)
    exact = M.auc_exact(df, "s", by=["m"]).first()
    assert exact["auc"] == pytest.approx(want, abs=1e-12)
    binned = M.auc_binned(df, "s", by=["m"], num_bins=50).first()
    assert binned["points"] <= 51 and abs(binned["auc"] - want) < 0.01
    # a strictly increasing transform leaves the area unchanged
    assert M.auc_exact(df.withColumn("s", F.exp("s")), "s", by=["m"]).first()["auc"] == pytest.approx(want, abs=1e-12)


def test_roc_curve_area_equals_exact(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 30)), int(rnd.random() < 0.3)) for _ in range(500)]
    df = spark.createDataFrame(rows, "s double, Class int").withColumn("m", F.lit(1))
    pts = sorted(((r["s"], r["tpr"], r["fpr"]) for r in M.roc_curve(df, "s", by=["m"]).collect()), reverse=True)
    area, px, py = 0.0, 0.0, 0.0
    for _, y, x in pts:
        area += (x - px) * (y + py) / 2
        px, py = x, y
    assert area == pytest.approx(_pairs_auc(rows), abs=1e-12)


@pytest.mark.parametrize(
    "tp,fp,fn,tn,acc,prec",
    [(104, 1369, 9, 55056, 0.9756270119211857, 0.9979793412018683),
     (60, 20, 38, 56526, 0.9989760610126404, 0.9988968309529165)],
)
def test_weighted_metrics_reproduce_published_values(spark, tp, fp, fn, tn, acc, prec):
    counts = spark.createDataFrame([(tp, fp, fn, tn)], "tp long, fp long, fn long, tn long")
    r = M.with_class_metrics(counts).first()
    assert r["accuracy"] == pytest.approx(acc, abs=1e-15)
    assert r["weighted_recall"] == pytest.approx(acc, abs=1e-15)
    assert r["weighted_precision"] == pytest.approx(prec, abs=1e-15)


def test_regression_metrics_constant_label(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    r = M.regression_metrics(df).first()
    assert r["rmse"] == 1.0 and r["mae"] == 1.0 and r["r2"] != r["r2"]
