"""Connected components of a link table of any size.

``local_stars`` shrinks the links that one task holds to a forest of stars.
``connected_components`` alternates the large-star and small-star steps
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until
every node points at the smallest node of its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage

LINK_SCHEMA = "node long, other long"


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as ``a``-``b``: from each node but the smallest to the smallest of its component."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[: len(a)], index[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        following = label.copy()
        np.minimum.at(following, label[x], least)
        np.minimum.at(following, label[y], least)
        while not np.array_equal(jumped := following[following], following):
            following = jumped
        if np.array_equal(following, label):
            break
        label = following
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = local_stars(np.concatenate([a, batch.column(0).to_numpy()]), np.concatenate([b, batch.column(1).to_numpy()]))
        if len(a) > 1 << 20:  # a bounded forest per task; the rest is left to the joins
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["node", "other"])
            a = b = np.zeros(0, np.int64)
    if len(a):
        yield pa.record_batch([pa.array(a), pa.array(b)], names=["node", "other"])


def _large_star(links: DataFrame) -> DataFrame:
    """Each node hands its smallest neighbour to its larger neighbours."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Each node hands its smallest neighbour to itself and its smaller neighbours."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    handed = links.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return handed.union(least.select("node", F.col("least").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component.

    ``links`` has two long columns; null ends and loops are ignored.  Every
    round is written to the shared folder, and only its row count and a
    checksum come back to the driver.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node != other")
    links = stage(links.mapInArrow(_shrink, LINK_SCHEMA), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = state
        links = stage(_small_star(_large_star(links)).distinct(), "links")
