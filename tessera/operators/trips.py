"""Trip cleaning and the three trip-duration feature recipes.

All recipes start from the distinct rows of the trip table and produce one
row per kept trip with named double features in a fixed order (order matters:
it breaks ties in split search) followed by ``label``.

* ``grid``  - four pickup-time patterns, flag "not false", hour, weekday and
  distance on the 6371.0088 km sphere rounded to 6 decimals.
* ``geo``   - ISO pickup time, the frequency-ranked flag index, hour and
  distance on the 6371 km sphere.
* ``basic`` - strict ISO pickup time without trimming, hour, flag "is yes".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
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
from tessera.session import broadcast_if_small, job_dir
from tessera.sources.sinks import stored_table

BASE_FEATURES = (
    "vendor_id",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
COORDINATES = BASE_FEATURES[2:]

GRID_FEATURES = BASE_FEATURES + ("flag", "hour", "weekday", "distance_km")
GEO_FEATURES = BASE_FEATURES + ("flag_index", "hour", "distance_km")
BASIC_FEATURES = BASE_FEATURES + ("hour", "flag")

RECIPE_FEATURES = {"grid": GRID_FEATURES, "geo": GEO_FEATURES, "basic": BASIC_FEATURES}

# What the recipes read of a trip beside its id.
RECIPE_COLUMNS = BASE_FEATURES + ("pickup_datetime", "store_and_fwd_flag", "trip_duration")

# Largest flag-index table (distinct stored flag texts) joined by broadcast.  The join key is
# heavily skewed (almost every trip has the same flag), so a shuffled join would put most trips
# in one task; beyond this size the planner's join with adaptive skew handling is used.
MAX_FLAG_BROADCAST = 100_000

# Accepted pickup-time patterns of the geo and basic recipes.
GEO_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm")
BASIC_PATTERNS = ("yyyy-M-d H:m:s",)


def distinct_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of every trip, once each.

    An id repeats only as a copy of its row, so only the columns that a job needs are read and shuffled.
    """
    return trips.select("id", *columns).distinct()


def is_finite(col: Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    return F.abs(col) < F.lit(float("inf"))


def grid_distance(df: DataFrame) -> Column:
    return F.round(
        haversine_km(
            F.col("pickup_latitude"),
            F.col("pickup_longitude"),
            F.col("dropoff_latitude"),
            F.col("dropoff_longitude"),
            GRID_RADIUS_KM,
            GRID_EPS,
        ),
        6,
    )


def geo_distance() -> Column:
    return haversine_km(
        F.col("pickup_latitude"),
        F.col("pickup_longitude"),
        F.col("dropoff_latitude"),
        F.col("dropoff_longitude"),
        GEO_RADIUS_KM,
        GEO_EPS,
    )


def _base_doubles() -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in BASE_FEATURES]


def grid_rejection_reason() -> Column:
    """First reason the grid recipe rejects a row, or NULL if it is kept.

    Expects ``pickup_ts`` and ``distance_km`` columns alongside the raw ones.
    """
    missing = F.lit(False)
    for c in BASE_FEATURES:
        missing = missing | F.col(c).isNull()
    return (
        F.when(F.col("pickup_ts").isNull(), F.lit("bad_time"))
        .when(missing, F.lit("missing_value"))
        .when(F.col("trip_duration").isNull(), F.lit("missing_label"))
        .when(~F.coalesce(is_finite(F.col("distance_km")), F.lit(False)), F.lit("bad_distance"))
    )


def with_grid_parts(trips: DataFrame) -> DataFrame:
    """Adds ``pickup_ts``, ``distance_km`` and ``reject_reason`` (NULL when kept)."""
    return (
        with_pickup_time(trips, "pickup_datetime", "pickup_ts")
        .withColumn("distance_km", grid_distance(trips))
        .withColumn("reject_reason", grid_rejection_reason())
    )


def grid_features(trips: DataFrame, keep: tuple[str, ...] = (), distinct: bool = False) -> DataFrame:
    """Ten-feature rows of the equal-width tree job from distinct trips.

    ``keep`` names extra source columns to carry along (e.g. ``pickup_zone``).  ``distinct`` tells, here and in the other
    recipes, that ``trips`` come from :func:`distinct_trips`.
    """
    stored = [c for c in keep if c in trips.columns]
    df = with_grid_parts(trips if distinct else distinct_trips(trips, *RECIPE_COLUMNS, *stored)).filter(F.col("reject_reason").isNull())
    return df.select(
        "id",
        *_base_doubles(),
        flag_not_false(F.col("store_and_fwd_flag")).alias("flag"),
        hour_of_day(F.col("pickup_ts")).cast("double").alias("hour"),
        day_of_week(F.col("pickup_ts")).cast("double").alias("weekday"),
        F.col("distance_km"),
        F.col("trip_duration").cast("double").alias("label"),
        *keep,
    )


def flag_index_table(trips: DataFrame) -> DataFrame:
    """Frequency rank of each stored flag value over distinct trips.

    One row per value as stored (NULL is its own group): ``flag_value``,
    ``trips`` and ``flag_index`` (0.0 for the most frequent non-NULL value,
    ties in ascending binary text order; NULL gets NULL).  The ranking window
    runs over the aggregated value table, whose size is the number of
    distinct flag texts, not the number of trips.
    """
    counts = distinct_trips(trips, "store_and_fwd_flag").groupBy(F.col("store_and_fwd_flag").alias("flag_value")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    rank_window = Window.orderBy(F.col("trips").desc(), F.col("flag_value").cast("binary").asc())
    ranked = counts.filter(F.col("flag_value").isNotNull()).withColumn(
        "flag_index", (F.row_number().over(rank_window) - 1).cast("double")
    )
    nulls = counts.filter(F.col("flag_value").isNull()).withColumn("flag_index", F.lit(None).cast("double"))
    return ranked.unionByName(nulls)


def stored_flag_index(trips: DataFrame) -> DataFrame:
    """:func:`flag_index_table`, computed once and kept in the shared folder."""
    return stored_table(flag_index_table(trips), job_dir(trips.sparkSession, "flag_index"))


def geo_features(trips: DataFrame, keep: tuple[str, ...] = (), flags: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """Nine-feature rows of the structured tree job from distinct trips.

    ``flags`` may pass a :func:`stored_flag_index` made earlier.
    """
    table = flags if flags is not None else stored_flag_index(trips)
    index = broadcast_if_small(table, MAX_FLAG_BROADCAST).select(
        F.col("flag_value").alias("store_and_fwd_flag"), "flag_index"
    )
    rows = trips if distinct else distinct_trips(trips, *RECIPE_COLUMNS, *keep)
    df = with_pickup_time(rows, "pickup_datetime", "pickup_ts", GEO_PATTERNS)
    required = F.col("pickup_ts").isNotNull() & F.col("store_and_fwd_flag").isNotNull() & F.col(
        "trip_duration"
    ).isNotNull()
    for c in BASE_FEATURES:
        required = required & F.col(c).isNotNull()
    df = df.filter(required).join(index, "store_and_fwd_flag", "left")
    return df.select(
        "id",
        *_base_doubles(),
        F.col("flag_index"),
        hour_of_day(F.col("pickup_ts")).cast("double").alias("hour"),
        geo_distance().alias("distance_km"),
        F.col("trip_duration").cast("double").alias("label"),
        *keep,
    )


def basic_features(trips: DataFrame, keep: tuple[str, ...] = (), distinct: bool = False) -> DataFrame:
    """Eight-feature rows of the basic tree job; malformed rows are dropped."""
    rows = trips if distinct else distinct_trips(trips, *RECIPE_COLUMNS, *keep)
    df = with_pickup_time(rows, "pickup_datetime", "pickup_ts", BASIC_PATTERNS, strip=False)
    required = F.col("pickup_ts").isNotNull() & F.col("trip_duration").isNotNull()
    for c in BASE_FEATURES:
        required = required & F.col(c).isNotNull()
    return df.filter(required).select(
        "id",
        *_base_doubles(),
        hour_of_day(F.col("pickup_ts")).cast("double").alias("hour"),
        flag_is_yes(F.col("store_and_fwd_flag")).alias("flag"),
        F.col("trip_duration").cast("double").alias("label"),
        *keep,
    )


def trip_features(trips: DataFrame, recipe: str = "grid", keep: tuple[str, ...] = ()) -> DataFrame:
    """Build one of the three ordered feature sets (``grid``, ``geo``, ``basic``)."""
    builders = {"grid": grid_features, "geo": geo_features, "basic": basic_features}
    if recipe not in builders:
        raise ValueError(f"unknown trip recipe {recipe!r}; expected one of {sorted(builders)}")
    return builders[recipe](trips, keep)
