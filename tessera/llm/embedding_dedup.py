"""Near-duplicate vectors by Euclidean p-stable hashing.

Normalised vectors are projected on random Gaussian directions, shifted and cut into cells.
Several such cells together name a bucket; each vector has one bucket in each of
several tables (Datar et al., "Locality-sensitive hashing scheme based on p-stable
distributions", 2004).  Vectors that share a bucket are compared by exact cosine in
double precision.  Equal vectors are compared once and counted by their number.

A bucket with many vectors is cut into tiles, and each pair of tiles is compared on its own, so
no task holds a whole hot bucket and no pair is skipped.  A pair that meets in
several tables counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, local_stars
from tessera.llm.staging import stage, with_row_ids
from tessera.llm.textops import mix

#: Width of a cell, for vectors of length 1.
CELL = 2.0
#: Vectors of one bucket that are compared at a time.
TILE = 2048

KEYED = "node long, copies long, vector binary, buckets binary"


def bucket_width(n: int) -> int:
    """Cells per bucket: enough that ``n`` unrelated vectors seldom share one (they share a cell about half the time)."""
    return max(6, int(np.ceil(np.log2(max(n, 2)) * 0.8)))


def table_count(width: int, threshold: float, missed: float = 0.002) -> int:
    """Tables needed for a pair exactly at ``threshold`` to be missed with probability ``missed`` at most."""
    ratio = CELL / np.sqrt(2 - 2 * threshold)
    from math import erf, exp, pi, sqrt

    same = erf(ratio / sqrt(2)) - 2 / (sqrt(2 * pi) * ratio) * (1 - exp(-(ratio**2) / 2))
    return int(np.ceil(np.log(missed) / np.log(1 - same**width)))


@lru_cache(maxsize=4)
def _directions(dimensions: int, width: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng([20240601, dimensions])
    return random.standard_normal((dimensions, width * tables)), random.uniform(0, CELL, width * tables), random.integers(0, 1 << 63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def buckets(vectors: np.ndarray, width: int, tables: int) -> np.ndarray:
    """One bucket name per vector and table."""
    directions, shifts, factors = _directions(vectors.shape[1], width, tables)
    cells = np.floor((vectors @ directions + shifts) / CELL).astype(np.int64).view(np.uint64)
    return mix((cells.reshape(len(vectors), tables, width) * factors).sum(axis=2, dtype=np.uint64) + np.uint64(vectors.shape[1])).view(np.int64)


def _hash(width: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, copies, vectors = batch.column(0), batch.column(1), batch.column(2)
            lengths = vectors.value_lengths().to_numpy()
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.cumsum(lengths) - lengths
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                for rows in np.array_split(own, len(own) // 2048 + 1):
                    found = flat[starts[rows][:, None] + np.arange(size)]
                    found /= np.abs(found).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                    found /= np.linalg.norm(found, axis=1, keepdims=True)
                    keys = buckets(found, width, tables)
                    yield pa.record_batch([node.take(pa.array(rows)), copies.take(pa.array(rows)), pa.array([x.tobytes() for x in found], pa.binary()), pa.array([x.tobytes() for x in keys], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))], names=["node", "copies", "vector", "buckets", "keys"])

    return run


def _compare(threshold: float):
    def tiles(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Linked pairs of one pair of tiles, as nodes and numbers of copies."""
        table, low, high = (rows.column(c)[0].as_py() for c in ("slot", "low", "high"))
        node, copies, tile = (rows.column(c).to_numpy() for c in ("node", "copies", "tile"))
        vector = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(len(node), -1)
        bucket = np.frombuffer(b"".join(rows.column("buckets").to_pylist()), np.int64).reshape(len(node), -1)
        first = np.flatnonzero(tile == low)
        second = first if low == high else np.flatnonzero(tile == high)
        for part in np.array_split(first, len(first) // 512 + 1):
            x, y = np.nonzero(vector[part] @ vector[second].T >= threshold)
            x, y = part[x], second[y]
            new = x < y if low == high else np.ones(len(x), bool)
            x, y = x[new], y[new]
            new = np.ones(len(x), bool)
            for earlier in range(table):
                new &= bucket[x, earlier] != bucket[y, earlier]
            yield node[x[new]], node[y[new]], copies[x[new]], copies[y[new]]

    def answer(rows: pa.Table) -> pa.RecordBatch:
        slot, bucket, low, high = (rows.column(c).to_numpy() for c in ("slot", "bucket", "low", "high"))
        change = (slot[1:] != slot[:-1]) | (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        ends = np.concatenate([np.flatnonzero(change) + 1, [len(slot)]])
        begins = np.concatenate([[0], ends[:-1]])
        linked, links, a, b = [], [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at, end in zip(begins[ends - begins > 1].tolist(), ends[ends - begins > 1].tolist()):
            for x, y, copies_x, copies_y in tiles(rows.slice(at, end - at)):
                linked += [x, y]
                links += [copies_y, copies_x]
                a, b = np.concatenate([a, x]), np.concatenate([b, y])
            if len(a) > 1 << 20:
                a, b = local_stars(a, b)
        node, index = np.unique(np.concatenate([*linked, a[:0]]), return_inverse=True)
        count = np.bincount(index, np.concatenate([*links, a[:0]]), len(node)).astype(np.int64)
        a, b = local_stars(a, b)
        return pa.record_batch([
            pa.array(np.concatenate([node, a])), pa.array(np.concatenate([count, np.zeros(len(a), np.int64)])),
            pa.concat_arrays([pa.nulls(len(node), pa.int64()), pa.array(b)]),
        ], names=["node", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by pair of tiles; each is compared once its last row is there."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= 4 * TILE:
                rows = pa.Table.from_batches(held)
                keys = np.stack([rows.column(c).to_numpy() for c in ("slot", "bucket", "low", "high")])
                changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
                if len(changes):
                    yield answer(rows.slice(0, changes[-1]))
                    held = rows.slice(changes[-1]).to_batches()
        if sum(x.num_rows for x in held):
            yield answer(pa.Table.from_batches(held))

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding", tile: int = TILE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of every row: how many other rows have a cosine of ``threshold`` or more, and the smallest id reached over such links.

    Links are exact; a pair just at the threshold is missed with a probability of 0.002, a closer one more rarely.

    Vectors that are null, empty, zero, or hold null or non-finite values link with nothing, and
    vectors of different lengths never link.  Repeated vectors link with each other.  A row
    without an id counts as a vector of its own and has no component name unless a row with an id reaches it.
    An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    named, row_id = with_row_ids(rows.select("vec_id", "vector", usable.alias("usable"), F.md5(F.concat_ws(",", F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string")))).alias("content")), "vectors")
    classes = named.where("usable").groupBy("content").agg(F.min(row_id).alias("node"), F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = stage(classes, "vector-classes")
    n = classes.count()
    width = bucket_width(n)
    hashed = stage(classes.select("node", "copies", "vector").mapInArrow(_hash(width, table_count(width, threshold)), KEYED + ", keys array<long>"), "vector-buckets")
    met = hashed.select("node", F.posexplode("keys").alias("slot", "bucket"))
    crowds = met.groupBy("slot", "bucket").count().where("count > 1").withColumn("tiles", F.ceil(F.col("count") / tile))
    # Only vectors that meet another one travel, once per bucket and pair of tiles.
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    meeting = met.join(crowds, ["slot", "bucket"]).withColumn("tile", own).withColumn("with", F.explode(F.sequence(F.lit(0), (F.col("tiles") - 1).cast("int"))))
    meeting = meeting.select("node", "slot", "bucket", "tile", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"))
    group = ["slot", "bucket", "low", "high"]
    found = stage(meeting.join(hashed.drop("keys"), "node").repartition(*group).sortWithinPartitions(*group).mapInArrow(_compare(threshold), "node long, links long, other long"), "vector-links")
    components = connected_components(found.where("other IS NOT NULL").select("node", "other"))
    # Vectors are told apart by row; a component is named by the smallest id among its rows.
    components = components.union(components.select("component", "component").distinct())  # the first member of each is not listed
    names = components.join(classes.select("node", "least_id"), "node").groupBy("component").agg(F.min("least_id").alias("name"))
    components = components.join(names, "component").select("node", "name")
    links = found.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.select("content", "node", "copies", "least_id").join(links, "node", "left").join(components, "node", "left")
    known = known.select("content", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("name", "least_id").alias("component_id"))
    matched = named.select("vec_id", F.when(F.col("usable"), F.col("content")).alias("content")).join(known, "content", "left")
    return matched.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
