"""Laws and side effects of the model jobs on the smallest tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions import GRID_EPS, GRID_RADIUS_KM, haversine_km
from tessera.plans import trip_reports, txn_reports


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_weighted_classes_carry_equal_weight(spark, small):
    w = txn_reports.txn_class_weights(spark, small).groupBy("Class").agg(
        F.sum("balanced_weight").alias("b"), F.sum("positive_weight").alias("p")).collect()
    (b0, p0), (b1, p1) = [(r["b"], r["p"]) for r in sorted(w, key=lambda r: r["Class"])]
    assert b0 == pytest.approx(b1) and p0 == pytest.approx(p1)


def test_quantile_bin_edges_respect_rank_bound(spark, small):
    edges = trip_reports.trip_quantile_bin_edges(spark, small).collect()
    assert edges
    by_feature = {}
    for r in edges:
        by_feature.setdefault(r["feature"], []).append((r["j"], r["threshold"]))
    for values in by_feature.values():
        values.sort()
        assert all(b[1] > a[1] for a, b in zip(values, values[1:]))


def test_nan_coordinates_stay_non_finite(spark):
    df = spark.createDataFrame([(float("nan"), 0.0, 1.0, 1.0), (90.0, 0.0, -90.0, 0.0)],
                               "a double, b double, c double, d double")
    rows = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"), GRID_RADIUS_KM, GRID_EPS)).collect()
    assert math.isnan(rows[0][0])
    assert math.isnan(rows[1][0]) or rows[1][0] == pytest.approx(math.pi * GRID_RADIUS_KM)


def test_binned_auc_within_bound_of_exact(spark, data_root):
    from tessera.plans import model_reports

    folder = f"{data_root}/sf0.01"
    exact = {r["model_id"]: r["auc"] for r in model_reports.txn_auc_exact(spark, folder).collect()}
    binned = {r["model_id"]: (r["points"], r["auc"]) for r in model_reports.txn_auc_binned(spark, folder).collect()}
    assert set(exact) == set(binned)
    for mid, (points, auc) in binned.items():
        assert points <= 1001
        assert (auc is None) == (exact[mid] is None)
        if auc is not None:
            assert abs(auc - exact[mid]) <= 0.002
