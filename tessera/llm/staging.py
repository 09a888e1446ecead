"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A staged table cuts lineage: what follows reads files that every executor can
reach, so a lost executor never forces the earlier steps to run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder; every call gives another one."""
    return f"{shared_dir(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_row_ids(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` as a written table with a unique long per row, and that column's name.

    Rows can then be told apart whatever their own columns hold (nulls, repeats).
    """
    row_id = fresh_name(df, "row_id")
    return stage(df.withColumn(row_id, F.monotonically_increasing_id()), name), row_id
