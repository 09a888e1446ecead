"""Readers for the card-fraud and taxi-trip tables.

Every table is one Parquet dataset under a data folder.  Column order and
types are fixed here so that jobs never depend on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_FEATURES = tuple(f"V{i}" for i in range(1, 29)) + ("Amount",)

# Columns of each table as stored.
CARD_TXN_COLUMNS = ("txn_id", "Time") + CARD_FEATURES + ("Class", "arrived_at")
TAXI_TRIP_COLUMNS = (
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
    "pickup_zone",
)
UPLOAD_LINE_COLUMNS = ("upload_id", "line_no", "received_at", "line")

SCHEMAS = {
    "card_txn": "txn_id bigint, Time double, "
    + ", ".join(f"{c} double" for c in CARD_FEATURES)
    + ", Class int, arrived_at timestamp_ntz",
    "taxi_trips": "id string, vendor_id int, pickup_datetime string, dropoff_datetime string, "
    "passenger_count int, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, store_and_fwd_flag string, "
    "trip_duration bigint, pickup_zone int",
    "trip_upload_lines": "upload_id bigint, line_no int, received_at timestamp_ntz, line string",
    "trip_zones": "zone_id int, borough string, zone_name string, service_zone string, "
    "center_lat double, center_lon double",
    "logit_models": "model_id int, model_name string, term string, position int, coefficient double",
    "tree_models": "model_id int, node_id bigint, feature string, threshold double, prediction double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
