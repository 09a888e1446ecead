import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    GRID_EPS,
    GRID_RADIUS_KM,
    apply_threshold,
    day_of_week,
    flag_is_yes,
    flag_not_false,
    haversine_km,
    hour_of_day,
    keyed_hash,
    keyed_hash_py,
    matched_pattern,
    parse_pickup_time,
    sigmoid,
    softplus,
)
from tessera.operators.cards import apply_zscore, scale_unit_variance, with_class_weights, zscore_stats


def test_pickup_patterns(spark):
    texts = ["3/14/2016 17:24", "03/14/2016 17:24:55", " 2016-03-14 17:24:55\t", "2016-03-14 17:24",
             "14.03.2016 08:12", "2016-02-30 10:00:00", "NULL", "", None, "2016-03-14 17:24:5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ts = parse_pickup_time(F.col("t"))
    rows = df.select("t", ts.alias("ts"), hour_of_day(ts).alias("h"), day_of_week(ts).alias("w"),
                     matched_pattern(F.col("t")).alias("p")).collect()
    got = {r["t"]: (r["h"], r["w"], r["p"]) for r in rows}
    for t in texts[:4]:
        assert got[t][:2] == (17, 0)
    assert got["3/14/2016 17:24"][2] == "M/d/yyyy H:m"
    assert got["03/14/2016 17:24:55"][2] == "M/d/yyyy H:m:s"
    assert got[" 2016-03-14 17:24:55\t"][2] == "yyyy-M-d H:m:s"
    assert got["2016-03-14 17:24"][2] == "yyyy-M-d H:m"
    for t in ["14.03.2016 08:12", "2016-02-30 10:00:00", "NULL", "", None]:
        assert got[t] == (None, None, None)
    assert got["2016-03-14 17:24:5"][0] == 17


def test_haversine_settings(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (40.7, -74.0, 40.7, -74.0), (None, 0.0, 1.0, 1.0)],
                               "la1 double, lo1 double, la2 double, lo2 double")
    geo = haversine_km(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2"))
    grid = haversine_km(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2"), GRID_RADIUS_KM, GRID_EPS)
    swapped = haversine_km(F.col("la2"), F.col("lo2"), F.col("la1"), F.col("lo1"))
    rows = df.select(geo.alias("g"), grid.alias("r"), swapped.alias("s")).collect()
    assert rows[0]["g"] == pytest.approx(111.194927, abs=1e-6)
    assert rows[0]["r"] == pytest.approx(111.195080, abs=1e-6)
    assert rows[1]["g"] == 0.0
    assert rows[1]["r"] == pytest.approx(0.000403, abs=1e-6)
    assert rows[0]["s"] == rows[0]["g"]
    assert rows[2]["g"] is None and rows[2]["r"] is None


def test_flag_rules(spark):
    values = ["Y", " y ", "N", "", "0", "false", "1", "yes", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", flag_is_yes(F.col("v")).alias("yes"), flag_not_false(F.col("v")).alias("nf")).collect()
    got = {r["v"]: (r["yes"], r["nf"]) for r in rows}
    assert [got[v][0] for v in values[:8]] == [1, 1, 0, 0, 0, 0, 0, 0]
    assert [got[v][1] for v in values[:8]] == [1, 1, 0, 0, 0, 0, 1, 1]
    assert got[None] == (0.0, 0.0)


def test_logistic_helpers(spark):
    df = spark.createDataFrame([(0.0,), (800.0,), (-800.0,), (2.0,)], "z double")
    rows = df.select(sigmoid(F.col("z")).alias("p"), softplus(F.col("z")).alias("sp"),
                     apply_threshold(sigmoid(F.col("z"))).alias("c")).collect()
    assert rows[0]["p"] == 0.5 and rows[0]["c"] == 0.0
    assert rows[1]["p"] == 1.0 and rows[2]["p"] == 0.0
    assert rows[1]["sp"] == 800.0 and rows[2]["sp"] == pytest.approx(0.0)
    assert rows[3]["sp"] == pytest.approx(math.log1p(math.exp(2.0)))


def test_keyed_hash_matches_python(spark):
    assert keyed_hash_py("42", 0) == 2836948935
    df = spark.createDataFrame([(k,) for k in [0, 1, 123456789, -5]], "k long")
    got = [r[0] for r in df.select(keyed_hash("42", F.col("k"))).collect()]
    assert got == [keyed_hash_py("42", k) for k in [0, 1, 123456789, -5]]


def test_scaling_and_weights(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1), (2.0, 5.0, 0), (3.0, 5.0, 0), (2.0, 5.0, 0)], "a double, c double, Class int")
    scaled = scale_unit_variance(df, {"a": 0.816496580927726, "c": 0.0}, ("a", "c")).collect()
    assert scaled[0]["a"] == pytest.approx(1 / 0.816496580927726) and scaled[0]["c"] == 0.0
    three = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "a double")
    z = apply_zscore(three, zscore_stats(three, ("a",)), ("a",)).collect()
    assert [r["a"] for r in z] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    w = with_class_weights(df, 3, 1).collect()
    assert (w[0]["balanced_weight"], w[1]["balanced_weight"]) == (0.75, 0.25)
    assert (w[0]["positive_weight"], w[1]["positive_weight"]) == (3.0, 1.0)
