"""Jobs that start from CSV files must give what they give from the tables."""

import pytest
from pyspark.sql import functions as F
from tessera.sources.csv import CARD_CSV_FIELDS
from tessera.sources.landing import land_transactions, land_upload
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_bad_fraud_field_fails_the_job(spark, scratch):
    header, good = ",".join(CARD_CSV_FIELDS), ",".join(["1"] * len(CARD_CSV_FIELDS))
    spark.createDataFrame([(header + "\n" + good + "\n" + good.replace("1", "x", 1),)], "v string").coalesce(1).write.text(f"{scratch}/csv")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|empty field"):
        land_transactions(spark, f"{scratch}/csv", f"{scratch}/tables")


def test_upload_lines_are_numbered_across_blocks(spark, scratch):
    spark.range(5000).select(F.concat(F.lit("line "), F.col("id").cast("string"))).coalesce(1).write.text(f"{scratch}/file")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        land_upload(spark, f"{scratch}/file", f"{scratch}/tables")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = read_table(spark, f"{scratch}/tables", "trip_upload_lines")
    assert found.count() == 5000 == found.select("line_no").distinct().count()
    assert found.where(F.col("line") != F.concat(F.lit("line "), (F.col("line_no") - 1).cast("string"))).count() == 0
