"""Streaming ingest of raw CSV trip uploads into the keyed request table.

An upload's lines may arrive over several micro-batches, and its line 1 (the
header) governs all of them, so every batch:

1. records the headers it brings (``headers`` changelog);
2. classifies its lines whose upload header is known, plus earlier lines that
   were waiting for a header that arrived in this batch; lines still without
   a header wait in the ``pending`` changelog;
3. appends accepted lines and quarantined lines (with their reason).

The request table is the newest accepted version of each id.  The newest of all does not depend on the order
in which versions come, so it is worked out when the table is read, and a batch never reads what
earlier batches accepted.

All outputs are changelogs keyed by batch id (see :mod:`tessera.streaming.common`),
so a batch replayed after a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import job_dir
from tessera.sources.tables import UPLOAD_LINE_COLUMNS
from tessera.sources.uploads import (
    accepted_requests,
    classify_lines,
    header_lines,
    latest_per_request,
    quarantined,
)
from tessera.streaming.common import BATCH_COL, read_batches, run_to_end, stream_table, write_batch

REQUEST_TABLE_SCHEMA = (
    "id string, upload_id bigint, line_no int, received_at timestamp_ntz, vendor_id double, "
    "pickup_datetime timestamp_ntz, passenger_count double, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, store_and_fwd_flag string"
)
REQUEST_TABLE_COLUMNS = ["id", "upload_id", "line_no", "received_at", "vendor_id", "pickup_datetime",
                         "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                         "dropoff_latitude", "store_and_fwd_flag"]


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Process one micro-batch of upload lines into the changelogs under ``out``."""
    lines = batch.select(*UPLOAD_LINE_COLUMNS).cache()
    try:
        write_batch(header_lines(lines), f"{out}/headers", batch_id)
        heads = read_batches(spark, f"{out}/headers", ["upload_id"], upto=batch_id)
        if heads is None:
            heads = spark.createDataFrame([], f"upload_id bigint, header_line string, {BATCH_COL} bigint")
        known = heads.groupBy("upload_id").agg(F.min(BATCH_COL).alias("header_batch"))
        texts = heads.select("upload_id", "header_line").dropDuplicates(["upload_id"])

        waiting = read_batches(spark, f"{out}/pending", ["upload_id", "line_no"], before=batch_id)
        ready = lines.join(known.select("upload_id"), "upload_id", "left_semi")
        if waiting is not None:
            freed = waiting.join(known.filter(F.col("header_batch") == batch_id).select("upload_id"), "upload_id",
                                 "left_semi")
            ready = ready.unionByName(freed.select(*UPLOAD_LINE_COLUMNS))
        write_batch(lines.join(known.select("upload_id"), "upload_id", "left_anti"), f"{out}/pending", batch_id)

        classified = classify_lines(ready, texts).cache()
        write_batch(accepted_requests(classified), f"{out}/accepted", batch_id)
        write_batch(quarantined(classified), f"{out}/quarantine", batch_id)
        classified.unpersist()
    finally:
        lines.unpersist()


def current_requests(spark: SparkSession, out: str) -> DataFrame | None:
    """The request table: per id, the newest accepted version; ``None`` while nothing was accepted."""
    rows = read_batches(spark, f"{out}/accepted", [])
    return None if rows is None else latest_per_request(rows).select(*REQUEST_TABLE_COLUMNS)


def start_upload_ingest(spark: SparkSession, data_dir: str, out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    lines = stream_table(spark, data_dir, "trip_upload_lines", max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_trip_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table after ingesting every upload line as a stream."""
    base = job_dir(spark, "stream_trip_upload_ingest", data_dir)
    run_to_end(start_upload_ingest(spark, data_dir, f"{base}/tables", f"{base}/checkpoint"))
    table = current_requests(spark, f"{base}/tables")
    if table is None:
        return spark.createDataFrame([], REQUEST_TABLE_SCHEMA)
    return table
