"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Every fingerprint gets a table of its Hamming distances to fixed reference
fingerprints.  Two fingerprints whose distances to any one reference differ by
more than the limit are further apart than the limit (triangle inequality), so
most pairs go before their bits are compared.

Pairs are sought among fingerprints that agree in some group of segments: cut
into ``m`` segments, two fingerprints that differ in at most ``d`` bits agree in
at least ``m - d`` of them, so no pair is missed.  ``m`` grows with the number of
fingerprints to keep these groups small.  Groups that are large all the same hold
close variants of one text; there, fingerprints meet at every value that lies
within half the limit of both, which costs a fixed number of rows each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import LINK_SCHEMA, connected_components, local_stars
from tessera.llm.staging import stage

HASH_SEED = 42
REFERENCES = np.random.default_rng(7).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.arange(16, dtype=np.uint64) % np.uint64(2)

#: Fingerprints that agree in a group of segments are compared pair by pair up to this many.
GROUP_LIMIT = 50_000

#: Shingles hashed before their bits are added up.
CHUNK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority bits over the hashes of all word shingles; 0 for a text without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    begins = np.concatenate([[0], ends[:-1]])
    n = max(1, len(tokens) - shingle_words + 1)
    ends = ends[min(shingle_words, len(tokens)) - 1 :] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begins[at : min(at + CHUNK, n)].tolist(), ends[at : at + CHUNK].tolist())], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, bits)`` of every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle_words) for x in batch.column(1).cast(pa.large_binary())], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(run, "doc_id long, bits long")


def _segment_masks(n: int, distance: int) -> list[int]:
    """Masks of ``m - distance`` of ``m`` segments, with the fewest segments for which random groups stay small."""
    for m in range(distance + 1, 33):
        if (64 * (m - distance)) // m >= np.log2(max(n, 1)) + 1:
            break
    bounds = [64 * i // m for i in range(m + 1)]
    segments = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    return [sum(x) for x in combinations(segments, m - distance)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def reference_distances(bits: np.ndarray) -> np.ndarray:
    """Table of Hamming distances from each fingerprint to each reference."""
    return np.bitwise_count(bits[:, None] ^ REFERENCES[None, :]).astype(np.int8)


def _linked(group: np.ndarray, bits: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Star links among fingerprints of the same group (``group`` is sorted) that differ in at most ``distance`` bits."""
    table = reference_distances(bits)
    order = np.lexsort((table[:, 0], group))
    group, bits, nodes, table = group[order], bits[order], nodes[order], table[order]
    a = b = np.zeros(0, np.int64)
    left = np.arange(len(bits) - 1)
    step = 1
    while len(left):
        right = left + step
        # Sorted by the first distance: once it is too far away, so are all later ones of the group.
        near = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        close = np.abs(table[left] - table[right]).max(axis=1, initial=0) <= distance
        x, y = left[close], right[close]
        same = np.bitwise_count(bits[x] ^ bits[y]) <= distance
        a, b = np.concatenate([a, nodes[x[same]]]), np.concatenate([b, nodes[y[same]]])
        if len(a) > 1 << 20:
            a, b = local_stars(a, b)
        step += 1
        left = left[left + step < len(bits)]
    return local_stars(a, b)


def _compare(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group is compared once its last row is there."""
        held: list[pa.RecordBatch] = []

        def compare(rows: pa.Table) -> pa.RecordBatch:
            slot, key, bits, node = (rows.column(i).to_numpy() for i in range(4))
            new = np.concatenate([[True], (slot[1:] != slot[:-1]) | (key[1:] != key[:-1])])
            a, b = _linked(np.cumsum(new), bits.view(np.uint64), node, distance)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["node", "other"])

        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= 100_000:
                rows = pa.Table.from_batches(held)
                slot, key = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                changes = np.flatnonzero((slot[1:] != slot[:-1]) | (key[1:] != key[:-1])) + 1
                if len(changes):
                    yield compare(rows.slice(0, changes[-1]))
                    held = rows.slice(changes[-1]).to_batches()
        if held and sum(x.num_rows for x in held):
            yield compare(pa.Table.from_batches(held))

    return run


def _meeting_points(distance: int):
    """Every value within half of ``distance`` bits of each fingerprint; all that meet there are linked."""
    flips = np.array([sum(1 << i for i in x) for k in range(distance // 2 + 1) for x in combinations(range(64), k)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, node in zip(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()):
                yield pa.record_batch([pa.array((flips ^ bits).view(np.int64)), pa.array(np.full(len(flips), node))], names=["point", "node"])

    return run


def near_links(distinct: DataFrame, distance: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links that connect all of ``distinct`` ``(bits, node)`` that differ in at most ``distance`` bits, an even number.

    Not every pair is returned, but enough that linked fingerprints stay connected.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    masks = _segment_masks(distinct.count(), distance)
    keys = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)])
    keyed = distinct.select("bits", "node", F.explode(keys).alias("k")).select("k.slot", "k.key", "bits", "node")
    large = stage(keyed.groupBy("slot", "key").count().where(F.col("count") > group_limit).select("slot", "key"), "simhash-large")
    links = None
    if not large.isEmpty():
        dense = keyed.join(large, ["slot", "key"], "left_semi").select("bits", "node").distinct()
        points = dense.mapInArrow(_meeting_points(distance), "point long, node long")
        links = points.groupBy("point").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
        links = links.select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("other")).where("node != other").distinct()
        keyed = keyed.join(large, ["slot", "key"], "left_anti")
    small = keyed.repartition("slot", "key").sortWithinPartitions("slot", "key").mapInArrow(_compare(distance), LINK_SCHEMA)
    return small if links is None else small.union(links)


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, bits, component_id)`` of every row: its fingerprint and the smallest id it reaches over links.

    Equal fingerprints are linked, so texts without words (null, empty or white
    space) form one component with all others of fingerprint zero.  Rows without an id
    link others as well; a component without any id is null.  Repeated rows give
    repeated results; an empty table gives none.
    """
    found = stage(fingerprints(docs, shingle_words, id_column, text_column), "simhash-bits")
    distinct = stage(found.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "simhash-distinct")
    # Fingerprints are linked as such; a component is named by the smallest id among its rows.
    components = connected_components(near_links(distinct.select("bits", F.col("bits").alias("node")), distance))
    grouped = distinct.join(components.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "least_id", F.coalesce("component", "bits").alias("component"))
    names = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(names, "component").select("bits", "component_id")
    return found.join(named, "bits", "left").select("doc_id", "bits", "component_id")
