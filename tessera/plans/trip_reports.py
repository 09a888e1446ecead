"""Trip-table jobs: cleaning views, feature tables, profiles and split search.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import (
    GEO_EPS,
    GEO_RADIUS_KM,
    GRID_EPS,
    GRID_RADIUS_KM,
    day_of_week,
    flag_is_yes,
    flag_not_false,
    haversine_km,
    hour_of_day,
    with_pickup_time,
)
from tessera.operators import ewtree
from tessera.operators.sampling import holdout_split
from tessera.operators.trips import (
    COORDINATES,
    GRID_FEATURES,
    RECIPE_COLUMNS,
    basic_features,
    distinct_trips,
    flag_index_table,
    geo_features,
    grid_features,
    with_grid_parts,
)
from tessera.sources.tables import read_table

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def pickup_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed pickup time, hour, weekday and the matching text pattern per trip."""
    df = with_pickup_time(distinct_trips(_trips(spark, data_dir), "pickup_datetime"), "pickup_datetime", "pickup_ts",
                          pattern_out="pattern")
    ts = F.col("pickup_ts")
    return df.select("id", ts, hour_of_day(ts).alias("hour"), day_of_week(ts).alias("weekday"), "pattern")


def trip_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup-to-dropoff great-circle distance under both trip-job settings."""
    df = distinct_trips(_trips(spark, data_dir), *COORDINATES)
    args = [F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude")]
    return df.select(
        "id",
        haversine_km(*args, radius=GEO_RADIUS_KM, eps=GEO_EPS).alias("distance_geo"),
        haversine_km(*args, radius=GRID_RADIUS_KM, eps=GRID_EPS).alias("distance_grid"),
    )


def store_flag_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each stored flag value is encoded by the three flag rules."""
    table = flag_index_table(_trips(spark, data_dir))
    v = F.col("flag_value")
    return table.select(
        "flag_value",
        F.col("trips").cast("bigint").alias("trips"),
        flag_is_yes(v).alias("flag_yes"),
        F.when(v.isNull(), F.lit(0.0)).otherwise(flag_not_false(v)).alias("flag_not_false"),
        "flag_index",
    )


def trip_features_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-feature training rows of the equal-width tree job."""
    return grid_features(_trips(spark, data_dir))


def trip_features_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-feature rows of the structured tree job."""
    return geo_features(_trips(spark, data_dir))


def trip_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-feature rows of the basic tree job."""
    return basic_features(_trips(spark, data_dir))


def reject_malformed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips the grid recipe rejects, with the first reason."""
    df = with_grid_parts(distinct_trips(_trips(spark, data_dir), *RECIPE_COLUMNS))
    return df.filter(F.col("reject_reason").isNotNull()).select("id", F.col("reject_reason").alias("reason"))


def trip_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 side of every distinct trip id by the keyed hash of the id text."""
    ids = _trips(spark, data_dir).select("id").distinct()
    return holdout_split(ids, "id").select("id", "bucket", "split")


def trip_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and duration statistics per weekday and pickup hour.

    The median is the exact lower middle; ``percentile_disc`` keeps a
    value-to-count map per group, so memory follows the number of distinct
    durations, not the number of trips.
    """
    df = grid_features(_trips(spark, data_dir))
    return df.groupBy(F.col("weekday").cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("label").alias("mean_duration"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY label)").alias("median_duration"),
        F.max("label").alias("max_duration"),
    )


def trip_zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, share and mean duration per pickup zone, with zone names.

    Trips are aggregated per zone before the join, so the hot airport zone
    costs one row per partition and the join sees at most one row per zone.
    """
    per_zone = distinct_trips(_trips(spark, data_dir), "pickup_zone", "trip_duration").groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("mean_duration")
    )
    zones = read_table(spark, data_dir, "trip_zones").select("zone_id", "borough", "zone_name")
    joined = per_zone.join(zones, per_zone["pickup_zone"] == zones["zone_id"], "left")
    total = F.sum("trips").over(Window.partitionBy())
    return joined.select(
        F.col("pickup_zone").alias("zone_id"),
        "borough",
        "zone_name",
        F.col("trips").cast("bigint").alias("trips"),
        (F.col("trips") / total).alias("share"),
        "mean_duration",
    )


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles (rank error at most 0.0001 n)."""
    df = grid_features(_trips(spark, data_dir))
    probs = list(QUANTILE_PROBABILITIES)
    q = df.agg(F.percentile_approx("label", probs, 10_000).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("q").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("probability").cast("double"), F.col("value").cast("double"))


def trip_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, distance, duration, flag share and zero-coordinate share."""
    df = grid_features(_trips(spark, data_dir), keep=("pickup_ts",))
    zero = F.lit(False)
    for c in COORDINATES:
        zero = zero | (F.col(c) == 0.0)
    return df.groupBy(F.date_trunc("month", F.col("pickup_ts")).cast("timestamp_ntz").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.avg("label").alias("mean_duration"),
        F.avg((F.col("flag") == 1.0).cast("double")).alias("flagged_share"),
        F.avg(zero.cast("double")).alias("zero_coord_share"),
    )


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids stored more than once, with copy counts and whether copies agree.

    Rows are first counted per distinct full row (NULLs compare equal in
    grouping), then per id: copies agree when the id has one distinct row.
    """
    trips = _trips(spark, data_dir)
    variants = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = variants.groupBy("id").agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("_v"))
    return per_id.filter(F.col("copies") > 1).select(
        "id", F.col("copies").cast("bigint"), (F.col("_v") == 1).alias("identical")
    )


def trip_duration_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact integer sums of the duration label over valid trips."""
    df = grid_features(_trips(spark, data_dir))
    y = F.col("label").cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("s2"))
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("sum_y"),
        F.coalesce(F.col("s2"), F.lit(0)).cast("bigint").alias("sum_y2"),
        F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n")).alias("mean_y"),
    )


def trip_zone_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and squared-error impurity of valid trips per pickup zone."""
    df = grid_features(_trips(spark, data_dir), keep=("pickup_zone",))
    return df.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("mean_y"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("sse"),
    )


def trip_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each grid feature, in feature order."""
    df = grid_features(_trips(spark, data_dir))
    aggs = []
    for i, f in enumerate(GRID_FEATURES):
        aggs += [F.min(f).alias(f"lo_{i}"), F.max(f).alias(f"hi_{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"), F.col(f"lo_{i}").alias("min_value"),
                 F.col(f"hi_{i}").alias("max_value"))
        for i, f in enumerate(GRID_FEATURES)
    ])
    return wide.select(F.inline(rows))


def trip_equal_width_thresholds(spark: SparkSession, data_dir: str, num_bins: int = 16) -> DataFrame:
    """Equal-width candidate thresholds of each grid feature over its full range."""
    ranges = trip_feature_ranges(spark, data_dir)
    lo, hi = F.col("min_value"), F.col("max_value")
    step = (hi - lo) / F.lit(float(num_bins))
    finite = (F.abs(lo) < F.lit(float("inf"))) & (F.abs(hi) < F.lit(float("inf")))
    ok = ranges.filter(finite & (hi > lo)).withColumn("step", step)
    return ok.select(
        "feature", "feature_index", F.explode(F.sequence(F.lit(1), F.lit(num_bins - 1))).alias("k"), "min_value", "step"
    ).select("feature", "feature_index", "k", ewtree.threshold_expr(F.col("min_value"), F.col("step"), F.col("k")).alias("threshold"))


def trip_split_candidates(spark: SparkSession, data_dir: str, num_bins: int = 16) -> DataFrame:
    """Left/right moments and total SSE of every equal-width root split."""
    _, found = ewtree.root_split_candidates(grid_features(_trips(spark, data_dir)), list(GRID_FEATURES), "label", num_bins)
    return spark.createDataFrame(
        [(GRID_FEATURES[c.feature_index], c.feature_index, c.k, c.threshold, *map(int, c.left), *map(int, c.right), c.sse)
         for c in found],
        "feature string, feature_index int, k int, threshold double, left_n bigint, left_sum bigint, left_sum2 bigint, "
        "right_n bigint, right_sum bigint, right_sum2 bigint, sse double",
    )


def trip_best_root_split(spark: SparkSession, data_dir: str, min_samples: int = 400, num_bins: int = 16) -> DataFrame:
    """The best equal-width root split with at least ``min_samples`` trips per side."""
    stats, found = ewtree.root_split_candidates(grid_features(_trips(spark, data_dir)), list(GRID_FEATURES), "label", num_bins)
    best = ewtree.best_split(stats, found, min_samples) if stats else None
    rows = []
    if best:
        (left_n, left_sum, _), (right_n, right_sum, _) = best.left, best.right
        rows = [(GRID_FEATURES[best.feature_index], best.feature_index, best.k, best.threshold, left_n, right_n,
                 float(left_sum) / left_n, float(right_sum) / right_n, ewtree.squared_error(stats["n"], stats["s"], stats["s2"]), best.sse)]
    return spark.createDataFrame(
        rows,
        "feature string, feature_index int, k int, threshold double, left_n bigint, right_n bigint, left_mean double, "
        "right_mean double, parent_sse double, sse double",
    )


QUANTILE_FEATURES = ("vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                     "dropoff_latitude", "hour", "distance_km")


def quantile_bin_edges(train: DataFrame, features=QUANTILE_FEATURES, bins: int = 32, tolerance: float = 0.01,
                       accuracy: int = 10_000) -> DataFrame:
    """Split candidates per feature: ``feature, j, threshold``.

    A feature with at most ``bins`` distinct values gets the midpoints between
    consecutive values (``j`` = 1, 2, ...).  Any other feature gets the
    approximate ``j/bins`` quantiles, kept only when the share of rows at or
    below them is within ``tolerance`` of ``j/bins`` (checked in one counting
    pass), so heavy ties never yield a misleading edge.  Exact distinct values
    are gathered only for features whose approximate distinct count is small,
    so what is collected stays bounded.
    """
    probs = [j / bins for j in range(1, bins)]
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = train.select(F.inline(entries))
    summary = long.groupBy("feature").agg(
        F.approx_count_distinct("value", 0.01).alias("approx_distinct"),
        F.percentile_approx("value", probs, accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    ).collect()
    small = [r["feature"] for r in summary if r["approx_distinct"] <= 2 * bins]
    values: dict[str, list[float]] = {}
    if small:
        for r in long.filter(F.col("feature").isin(*small)).groupBy("feature", "value").count().collect():
            values.setdefault(r["feature"], []).append(r["value"])
    rows = []
    candidates = []
    for r in summary:
        f = r["feature"]
        distinct = sorted(values.get(f, []))
        if f in values and len(distinct) <= bins:
            rows += [(f, j, (a + b) / 2.0) for j, (a, b) in enumerate(zip(distinct, distinct[1:]), start=1)]
        else:
            candidates += [(f, j, float(t)) for j, t in enumerate(r["q"] or [], start=1)]
    spark = train.sparkSession
    if candidates:
        # A value's bin is the number of a feature's candidates strictly below it, so the rows at
        # or below candidate j are the bins < j: one count per (feature, bin) gives every share.
        by_feature: dict[str, list[tuple[int, float]]] = {}
        for f, j, t in candidates:
            by_feature.setdefault(f, []).append((j, t))
        bin_expr = None
        for f, cands in by_feature.items():
            arr = F.array(*[F.lit(t) for _, t in cands])
            b = F.size(F.filter(arr, lambda t: t < F.col("value")))
            bin_expr = F.when(F.col("feature") == f, b) if bin_expr is None else bin_expr.when(F.col("feature") == f, b)
        counts = {(r["feature"], r["bin"]): r["count"] for r in
                  long.filter(F.col("feature").isin(*by_feature)).groupBy("feature", bin_expr.alias("bin")).count().collect()}
        totals = {r["feature"]: r["n"] for r in summary}
        for f, cands in by_feature.items():
            for pos, (j, t) in enumerate(cands, start=1):
                at_or_below = sum(counts.get((f, b), 0) for b in range(pos))
                if totals[f] and abs(at_or_below / totals[f] - j / bins) <= tolerance:
                    rows.append((f, j, t))
    return spark.createDataFrame(rows, "feature string, j int, threshold double")


def trip_quantile_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 32-bin quantile split candidates of the structured trip features (training side)."""
    from tessera.operators.sampling import train_test

    train, _ = train_test(geo_features(_trips(spark, data_dir)), "id")
    return quantile_bin_edges(train)


def trip_airport_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips from airport zones against all others: volume, duration and distance.

    Trips are grouped by their pickup zone's service zone (``Airports`` or
    ``Boro Zone``; NULL for a missing or unknown zone).  The zone table is
    joined after aggregating per zone, so the join sees one row per zone.
    """
    rows = grid_features(_trips(spark, data_dir), keep=("pickup_zone",))
    per_zone = rows.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("label").alias("_dur"),
        F.sum("distance_km").alias("_dist"),
        F.count_if(F.col("label") > 3600).alias("_long"),
    )
    zones = read_table(spark, data_dir, "trip_zones").select("zone_id", "service_zone")
    joined = per_zone.join(zones, per_zone["pickup_zone"] == zones["zone_id"], "left")
    return joined.groupBy("service_zone").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        (F.sum("_dur") / F.sum("trips")).alias("mean_duration"),
        (F.sum("_dist") / F.sum("trips")).alias("mean_distance_km"),
        (F.sum("_long") / F.sum("trips")).alias("over_hour_share"),
    )
