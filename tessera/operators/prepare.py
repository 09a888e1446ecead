"""Small table preparations shared by the jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_features(df: DataFrame, exclude=("Time", "Class")) -> list[str]:
    """All column names except ``exclude``, in table order."""
    return [c for c in df.columns if c not in set(exclude)]


def project_rename(df: DataFrame, mapping: dict[str, str], keep=None) -> DataFrame:
    """Rename columns (e.g. the target to ``label``) and optionally keep only ``keep`` (new names)."""
    out = df.withColumnsRenamed(mapping)
    return out.select(*keep) if keep is not None else out


def filter_label(df: DataFrame, label: str, value) -> DataFrame:
    """Rows of one class."""
    return df.filter(F.col(label) == F.lit(value))


def stage_table(df: DataFrame, partitions: int | None = None, keys=()) -> DataFrame:
    """Persist a table that is scanned repeatedly (memory, spilling to disk).

    ``partitions``/``keys`` rebalance it first.  Call ``unpersist()`` on the
    result when done.
    """
    if partitions is not None:
        df = df.repartition(partitions, *keys) if keys else df.repartition(partitions)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def attach_predictions(rows: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Pair each source row with its prediction columns by key (inner join)."""
    return rows.join(predictions, key, "inner")
