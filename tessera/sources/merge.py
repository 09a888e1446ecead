"""Keyed tables maintained by merging batches of rows.

A table is an append-only changelog partitioned by batch id (the layout the
streaming jobs use).  A merge reads the current table, works out which keys it
changes, and appends only those rows as the next batch; readers take each
key's row from its highest batch.  Nothing is overwritten or deleted, so:

* re-running a merge on input already merged appends nothing new;
* a merge stopped midway left no committed files (the job commit makes its
  files visible at once), and running it again gives the same table.

One writer at a time per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.common import BATCH_COL, latest_per_key, read_batches, write_batch


def current_table(spark: SparkSession, root: str, key: list[str]) -> DataFrame | None:
    """Per key, the row of its latest batch; ``None`` while the table is empty."""
    rows = read_batches(spark, root, key)
    return None if rows is None else latest_per_key(rows, key)


def _next_batch(spark: SparkSession, root: str, key: list[str]) -> int:
    rows = read_batches(spark, root, key)
    if rows is None:
        return 0
    top = rows.agg(F.max(BATCH_COL)).first()[0]
    return 0 if top is None else int(top) + 1


def merge_insert_new(spark: SparkSession, updates: DataFrame, root: str, key: list[str]) -> int:
    """Insert rows whose key is not in the table yet; existing keys keep their row.

    Returns the number of rows inserted.
    """
    incoming = updates.dropDuplicates(key)
    current = current_table(spark, root, key)
    if current is not None:
        incoming = incoming.join(current.select(*key), key, "left_anti")
    incoming = incoming.cache()
    try:
        n = incoming.count()
        if n:
            write_batch(incoming, root, _next_batch(spark, root, key))
        return n
    finally:
        incoming.unpersist()


def latest_by_version(df: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``version`` tuple (combined map-side)."""
    rest = [c for c in df.columns if c not in key and c not in version]
    best = df.groupBy(*key).agg(F.max(F.struct(*version, *rest)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in version + rest]).select(*df.columns)


def merge_latest(spark: SparkSession, updates: DataFrame, root: str, key: list[str], version: list[str]) -> int:
    """Keep, per key, the row with the greatest ``version`` among the table's and the incoming rows.

    A newer version replaces an older one, never the reverse, and the result
    does not depend on the order batches are merged in.  Only keys whose
    version changes are written.  Returns the number of rows written.
    """
    columns = updates.columns
    incoming = latest_by_version(updates, key, version)
    current = current_table(spark, root, key)
    if current is not None:
        now = current.select(*key, F.struct(*version).alias("_now"))
        joined = incoming.join(now, key, "left")
        incoming = joined.filter(F.col("_now").isNull() | (F.struct(*version) > F.col("_now"))).select(*columns)
    changed = incoming.cache()
    try:
        n = changed.count()
        if n:
            write_batch(changed, root, _next_batch(spark, root, key))
        return n
    finally:
        changed.unpersist()
