"""Streams resumed from their checkpoints give the batch answer, with nothing lost or repeated."""

import os

from pyspark.sql import functions as F

from compare import compare, duck
from tessera.plans.reference_sql import REFERENCE_SQL
from tessera.sources.tables import read_table
from tessera.operators.scoring import logit_terms
from tessera.streaming import cards, trips


def _write_slices(spark, src, dst, name, order):
    from pyspark.sql import Window

    df = read_table(spark, src, name).withColumn("_slice", F.ntile(3).over(Window.orderBy(*order)))
    return [df.filter(F.col("_slice") == i).drop("_slice") for i in (1, 2, 3)]


def _append(df, dst, name, i):
    df.coalesce(1).write.parquet(f"{dst}/_staging_{i}")
    part = [f for f in os.listdir(f"{dst}/_staging_{i}") if f.endswith(".parquet")][0]
    os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
    os.rename(f"{dst}/_staging_{i}/{part}", f"{dst}/{name}.parquet/part-{i}.parquet")


def test_scoring_and_alert_counts_survive_restarts(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    slices = _write_slices(spark, src, scratch, "card_txn", ["arrived_at", "txn_id"])
    terms = logit_terms(read_table(spark, src, "logit_models"), [1])[1]
    for i, part in enumerate(slices, start=1):
        _append(part, scratch, "card_txn", i)
        # a fresh query object each time: the checkpoint carries the progress
        cards.start_txn_scoring(spark, scratch, terms, f"{scratch}/scored", f"{scratch}/ck1").awaitTermination()
        cards.start_alert_counts(spark, scratch, terms, f"{scratch}/alerts", f"{scratch}/ck2").awaitTermination()
    con = duck(src)
    assert compare(spark.read.parquet(f"{scratch}/scored"), con, REFERENCE_SQL["stream_txn_scoring"]) == []
    assert compare(cards.current_alert_counts(spark, f"{scratch}/alerts"), con,
                   REFERENCE_SQL["stream_txn_alert_counts"]) == []


def test_duration_stats_count_each_trip_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    slices = _write_slices(spark, src, scratch, "taxi_trips", ["id"])
    for i, part in enumerate(slices, start=1):
        _append(part.unionByName(part.limit(5)), scratch, "taxi_trips", i)
        trips.start_duration_stats(spark, scratch, f"{scratch}/stats", f"{scratch}/ck").awaitTermination()
    got = trips.current_duration_stats(spark, f"{scratch}/stats")
    assert compare(got, duck(src), REFERENCE_SQL["stream_trip_duration_stats"]) == []


def test_scoring_keeps_rows_that_are_stored_out_of_arrival_order(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    for i, part in enumerate(_write_slices(spark, src, scratch, "card_txn", ["Time", "txn_id"]), start=1):
        _append(part, scratch, "card_txn", i)
    terms = logit_terms(read_table(spark, src, "logit_models"), [1])[1]
    cards.start_txn_scoring(spark, scratch, terms, f"{scratch}/scored", f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    assert compare(spark.read.parquet(f"{scratch}/scored"), duck(src), REFERENCE_SQL["stream_txn_scoring"]) == []
