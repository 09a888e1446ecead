"""Values at the edge of what parsers and metrics accept."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import parse_pickup_time
from tessera.operators.metrics import auc_binned
from tessera.sources.csv import cast_strict


def test_impossible_times_and_trailing_newlines(spark):
    rows = [("2016-03-14 17:24:59",), ("2016-03-14 17:24:60",), ("2016-03-14 17:24:55\n",)]
    table = spark.createDataFrame(rows, "t string")
    assert [r[0] is not None for r in table.select(parse_pickup_time(F.col("t"), strip=False)).collect()] == [True, False, False]
    assert [r[0] is not None for r in table.select(parse_pickup_time(F.col("t"))).collect()] == [True, False, True]


def test_strict_cast_fails_on_an_empty_field(spark):
    assert cast_strict(spark.createDataFrame([("1",)], "Amount string"), ["Amount"]).first()[0] == 1.0
    table = spark.createDataFrame([("1",), (None,)], "Amount string")
    with pytest.raises(Exception, match="empty field"):
        cast_strict(table, ["Amount"]).collect()


def test_binned_auc_without_one_class(spark):
    table = spark.createDataFrame([(0.1, 0), (0.7, 0)], "score double, Class int")
    assert auc_binned(table, "score", "Class").first()["auc"] is None
