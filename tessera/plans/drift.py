"""Drift between the trips that a tree was trained on and the requests it is asked about."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import quantile_cuts
from tessera.operators.trips import GRID_FEATURES, grid_features
from tessera.plans.uploads import latest_requests, upload_grid_features
from tessera.sources.tables import read_table

DRIFT_SCHEMA = "feature string, feature_index int, bin int, upper double, trips bigint, requests bigint, psi double"


def bin_counts(rows: DataFrame, features, cuts: list[list[float]]) -> dict[tuple[int, int], int]:
    """Rows per feature and bin, the bin being the number of cuts below a value; NaN and NULL are in the last one."""
    bins = []
    for i, (f, own) in enumerate(zip(features, cuts)):
        x = F.coalesce(F.col(f), F.lit(float("nan")))
        bins.append(F.struct(F.lit(i).alias("feature_index"), sum(((x > F.lit(c)).cast("int") for c in own), F.lit(0)).alias("bin")))
    return {(r["feature_index"], r["bin"]): r["count"] for r in rows.select(F.inline(F.array(*bins))).groupBy("feature_index", "bin").count().collect()}


def stability_index(expected: list[int], found: list[int]) -> float:
    """Population stability index of two histograms, half a row added to every bin."""
    p, q = ([(x + 0.5) / (sum(own) + 0.5 * len(own)) for x in own] for own in (expected, found))
    return sum((b - a) * log(b / a) for a, b in zip(p, q))


def feature_drift(spark: SparkSession, trips: DataFrame, requests: DataFrame, features=GRID_FEATURES, parts: int = 10) -> DataFrame:
    """Trips and requests per feature and bin between the trips' quantiles, with each feature's stability index.

    No rows if one side is empty.
    """
    rows = []
    total, cuts = quantile_cuts(trips, features, parts)
    counts = [bin_counts(side, features, cuts) for side in (trips, requests)] if total else [{}, {}]
    if all(counts):
        for i, (f, own) in enumerate(zip(features, cuts)):
            here, there = ([side.get((i, b), 0) for b in range(len(own) + 1)] for side in counts)
            psi = stability_index(here, there)
            rows += [(f, i, b, upper, here[b], there[b], psi) for b, upper in enumerate([*own, None])]
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def trip_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do uploaded trip requests still look like the training trips?  Values of the stability index above 0.2 usually call for a new tree."""
    trips = grid_features(read_table(spark, data_dir, "taxi_trips")).select(*GRID_FEATURES).cache()
    requests = upload_grid_features(latest_requests(spark, data_dir)).select(*GRID_FEATURES)
    try:
        return feature_drift(spark, trips, requests)
    finally:
        trips.unpersist()
