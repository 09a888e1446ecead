"""Sharding by fixed virtual slots.

Rows are hashed into a few thousand slots that never change.  A small versioned
map says which shard holds each slot.  Rebalancing edits the map: it moves or
swaps as few slots as it takes to even out the shards' bytes, and stores the result as
the next version, so earlier placements stay on record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.llm.staging import fresh_name

SLOTS = 4096


def virtual_slot(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """The shard of every slot before any sizes are known."""
    return np.arange(slots) % shards


def rebalance(shard_of: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float = 1e-4) -> np.ndarray:
    """Edit a slot map until no shard is ``tolerance`` of the mean away from another, or no move or swap helps.

    Each step evens out the fullest and the emptiest shard by the one slot, or the
    pair of slots to exchange, that comes closest to half their difference.  Slots of shards that
    no longer exist are dealt out first.
    """
    shard_of = np.where(shard_of < shards, shard_of, np.arange(len(shard_of)) % shards)
    load = np.bincount(shard_of, sizes, shards)
    while (gap := load.max() - load.min()) > tolerance * load.mean():
        full, empty = int(load.argmax()), int(load.argmin())
        here, there = np.flatnonzero(shard_of == full), np.flatnonzero(shard_of == empty)
        here = here[sizes[here] > 0]
        # Sizes that may come back in exchange, nothing (a plain move) first.
        back = np.concatenate([[0], np.sort(sizes[there])])
        wanted = sizes[here] - gap / 2
        at = np.clip(np.searchsorted(back, wanted), 0, len(back) - 1)
        at = np.where((at > 0) & (np.abs(back[at - 1] - wanted) <= np.abs(back[at] - wanted)), at - 1, at)
        shift = sizes[here] - back[at]
        best = int(np.abs(shift - gap / 2).argmin())
        if not 0 < shift[best] < gap:
            break
        shard_of[here[best]] = empty
        if at[best]:
            shard_of[there[np.argsort(sizes[there], kind="stable")[at[best] - 1]]] = full
        load = np.bincount(shard_of, sizes, shards)
    return shard_of


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """The newest version of the slot map in ``folder``, or None if it holds none."""
    try:
        return spark.read.parquet(folder).agg(F.max("version")).first()[0]
    except AnalysisException as error:  # no folder yet, or only what an unfinished write left
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def save_map(spark: SparkSession, folder: str, shard_of: np.ndarray) -> int:
    """Store a slot map as the next version and return its number; earlier versions stay.  One job at a time may do so."""
    latest = latest_version(spark, folder)
    version = 0 if latest is None else latest + 1
    rows = pd.DataFrame({"virtual_slot": np.arange(len(shard_of), dtype=np.int32), "shard": shard_of.astype(np.int32)})
    # A write that was cut short leaves a folder without rows, which this one then fills.
    spark.createDataFrame(rows).coalesce(1).write.mode("append").parquet(f"{folder}/version={version}")
    return version


def load_map(spark: SparkSession, folder: str, version: int) -> np.ndarray:
    rows = spark.read.parquet(f"{folder}/version={version}").toPandas()
    return rows.sort_values("virtual_slot")["shard"].to_numpy()


def shard_rows(rows: DataFrame, size: str, keys: list[str], shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """``rows`` with three more columns: ``virtual_slot``, ``shard`` and ``place``, the row's gapless number within its shard.

    ``size`` names the column with each row's bytes, ``keys`` those that decide the
    slot and the order of rows within it.  ``rows`` is read twice, so it
    should be a stored table.  The latest map in ``map_folder`` is edited for these sizes and stored there as
    the next version, unless nothing had to move; without one, the first map is stored as version 0 before.

    Null keys and sizes are allowed (a null size counts as 0).  Repeated rows share a
    slot and get places of their own.  An empty table gives no rows.  Columns of ``rows`` stay as they are: where one has
    the name of a new column, the new one's gets an underscore.
    """
    spark = rows.sparkSession
    slot, shard, place, start = (fresh_name(rows, x) for x in ("virtual_slot", "shard", "place", "start"))
    slotted = rows.withColumn(slot, virtual_slot(*map(F.col, keys), slots=slots))
    found = slotted.groupBy(F.col(slot).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n")).toPandas().fillna(0)
    found = found.set_index("slot").reindex(range(slots), fill_value=0)
    version = latest_version(spark, map_folder)
    if version is None:
        version = save_map(spark, map_folder, first_map(shards, slots))
    before = load_map(spark, map_folder, version)
    if len(before) != slots:
        raise ValueError(f"the stored map has {len(before)} slots, not {slots}")
    shard_of = rebalance(before, found["bytes"].to_numpy(float), shards)
    if (shard_of != before).any():
        save_map(spark, map_folder, shard_of)
    placed = found.reset_index().assign(shard=shard_of)
    placed["start"] = placed.groupby("shard")["n"].cumsum() - placed["n"]
    placed = placed[["slot", "shard", "start"]].astype({"slot": "int32", "shard": "int32", "start": "int64"})
    within = F.row_number().over(Window.partitionBy(slot).orderBy(*keys))
    numbered = slotted.withColumn(place, within).join(F.broadcast(spark.createDataFrame(placed).toDF(slot, shard, start)), slot)
    return numbered.select(*rows.columns, slot, shard, (F.col(start) + F.col(place) - 1).alias(place))
