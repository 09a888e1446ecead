import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.prepare import attach_predictions, filter_label, project_rename, select_features, stage_table
from tessera.operators.trips import grid_features
from tessera.sources.csv import (
    TRIP_CSV_FIELDS,
    cast_strict,
    read_csv_inferred,
    read_csv_positional,
    typed_trips,
)
from tessera.sources.sinks import read_report, write_csv, write_report
from tessera.sources.tables import read_table


def _write_lines(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_positional_csv_drops_every_header_copy(spark, scratch):
    # made-up trip extract lines for the test, with a repeated header and broken rows
    header = "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration"
    lines = [header,
             'id1,2,2016-03-14 17:24:55,x,1,-73.98,40.76,-73.96,40.77,N,455',
             header,
             '"id2","1","2016-03-14 17:25:00","x","1","-73.9","40.7","-73.8","40.6","Y","100",extra',
             'id3,1,2016-03-14 17:26:00,x,abc,-73.9,40.7,-73.8,40.6,N,100',
             'id4,1,2016-03-14']
    _write_lines(f"{scratch}/trips.csv", lines)
    rows = read_csv_positional(spark, f"{scratch}/trips.csv", TRIP_CSV_FIELDS, n_columns=12)
    got = {r["id"]: r for r in rows.collect()}
    assert set(got) == {"id1", "id2", "id3", "id4"}
    assert got["id2"]["store_and_fwd_flag"] == "Y" and got["id4"]["passenger_count"] is None
    typed = typed_trips(rows)
    kept = {r["id"] for r in grid_features(typed.withColumn("pickup_zone", F.lit(None).cast("int"))).collect()}
    assert kept == {"id1", "id2"}


def test_strict_cast_fails_on_bad_field(spark, scratch):
    _write_lines(f"{scratch}/cards.csv", ['"Time","V1","Class"', '"0","1.5","0"', '1,abc,0'])
    rows = read_csv_positional(spark, f"{scratch}/cards.csv", ("Time", "V1", "Class"))
    with pytest.raises(Exception):
        cast_strict(rows, ("Time", "V1", "Class")).collect()
    ok = cast_strict(rows.filter(F.col("V1") != "abc"), ("Time", "V1", "Class")).first()
    assert (ok["Time"], ok["V1"], ok["Class"]) == (0.0, 1.5, 0.0)


def test_csv_round_trip_and_inferred_read(spark, data_root, scratch):
    zones = read_table(spark, f"{data_root}/sf0.001", "trip_zones")
    write_csv(zones, f"{scratch}/zones")
    assert len([f for f in os.listdir(f"{scratch}/zones") if f.endswith(".csv")]) == 1
    back = read_csv_inferred(spark, f"{scratch}/zones")
    assert back.columns == zones.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, zones.collect()))
    write_report(spark, [("RMSE", 1.5), ("R2", 0.25)], f"{scratch}/report")
    assert read_report(spark, f"{scratch}/report") == ["RMSE: 1.5", "R2: 0.25"]


def test_small_preparations(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 1, 7), (1.0, 2.0, 3.0, 0, 8)], "Time double, V1 double, Amount double, Class int, k int")
    assert select_features(df, ("Time", "Class", "k")) == ["V1", "Amount"]
    assert project_rename(df, {"Class": "label"}, keep=["k", "label"]).columns == ["k", "label"]
    assert filter_label(df, "Class", 1).count() == 1
    staged = stage_table(df, partitions=2, keys=("k",))
    preds = spark.createDataFrame([(7, 0.9)], "k int, p double")
    assert attach_predictions(staged, preds, "k").select("p").first()[0] == 0.9
    staged.unpersist()
