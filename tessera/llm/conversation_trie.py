"""Prefix trie of conversations: which turns several of them begin with.

Blocks of conversations are indexed vertically: each (position, turn) has a bitset
of the conversations that hold it.  Walking a block depth first, a node's bitset
intersected with the postings of the next position gives its children, their
numbers of members and the conversations that end there.  Nodes of all blocks
then meet by a hash of their whole prefix.

Sums over subtrees need no walk of the merged trie.  Each node belongs to its
smallest member, so a conversation owns the lower end of its own path, and adds
the sums of that end to the nodes above it.  That is one row per turn in all.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.mixing import word_count
from tessera.llm.staging import stage

#: Conversations in one block of bitsets, and turns after which a block is closed early.
BLOCK_CONVERSATIONS, BLOCK_TURNS = 4096, 1 << 18
#: Ids of this many neighbouring numbers are joined into one text before all texts of a node are hashed in order.
IDS_PER_TEXT = 1024

ROOT = bytes(16)
TURNS = "array<struct<turn: binary, words: bigint>>"
NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.list_(pa.int64()))])


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with a 128-bit hash and the number of words of each turn, in order.

    ``turns`` has the columns ``conv_id, turn, role, text``; more are ignored.  Turns without a number come first.  Equal numbers go by
    role, the text's first 64 characters and its hash; repeated rows are turns of their own.  A null role or text is empty.  Rows without a conversation are left out.
    A conversation's turns (some 40 bytes each, whatever their texts) have to fit into the memory of a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    found = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), key.alias("key"), word_count("text").cast("long").alias("words"), F.substring(text, 1, 64).alias("begin")).alias("t")
    )
    ordered = F.array_sort(F.collect_list(F.struct("t.turn", "t.role", "t.begin", "t.key", "t.words")))
    # Sorting puts null turns last, so these are taken first.
    first, rest = F.filter(ordered, lambda t: t["turn"].isNull()), F.filter(ordered, lambda t: t["turn"].isNotNull())
    return found.groupBy("conv_id").agg(F.concat(first, rest).alias("t")).select("conv_id", F.transform("t", lambda t: F.struct(t["key"].alias("turn"), t["words"].alias("words"))).alias("turns"))


def _add_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [list(accumulate((t["turn"] for t in own), lambda node, turn: xxhash.xxh3_128_digest(node + turn), initial=ROOT)) for own in batch.column("turns").to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array(paths, pa.list_(pa.binary()))], names=["conv_id", "turns", "path"])


def walk(conversations: list[dict]) -> Iterator[tuple]:
    """Nodes of one block's trie, depth first: ``(node, parent, depth, words, smallest member, members, ends)``."""
    conversations = sorted(conversations, key=lambda c: c["conv_id"])
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, own in enumerate(conversations):
        ended[len(own["turns"])] |= 1 << i
        for position, turn in enumerate(own["turns"]):
            postings[position, turn["turn"]] |= 1 << i
    open_nodes = [(ROOT, None, 0, 0, (1 << len(conversations)) - 1)]
    while open_nodes:
        node, parent, depth, words, members = open_nodes.pop()
        ends = members & ended[depth]
        yield node, parent, depth, words, conversations[lowest(members)]["conv_id"], members.bit_count(), [conversations[i]["conv_id"] for i in places(ends)]
        left = members ^ ends
        while left:
            own = conversations[lowest(left)]
            turn = own["turns"][depth]
            child = left & postings[depth, turn["turn"]]
            open_nodes.append((own["path"][depth + 1], node, depth + 1, turn["words"], child))
            left ^= child


def lowest(bits: int) -> int:
    """The place of the lowest bit that is set."""
    return (bits & -bits).bit_length() - 1


def places(bits: int) -> Iterator[int]:
    """The places of all bits that are set, in ascending order."""
    while bits:
        yield lowest(bits)
        bits &= bits - 1


def _walk_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes() -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, field.type) for x, field in zip(zip(*walk(block)), NODES)], schema=NODES)

    block, turns = [], 0
    for batch in batches:
        for own in batch.to_pylist():
            block.append(own)
            turns += len(own["turns"])
            if len(block) == BLOCK_CONVERSATIONS or turns >= BLOCK_TURNS:
                yield nodes()
                block, turns = [], 0
    if block:
        yield nodes()


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, comma-joined; rows come sorted, so that one hash is open at a time."""
    node = digest = None
    for batch in batches:
        done = []
        for following, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if following != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = following, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.record_batch([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _end_digests(nodes: DataFrame) -> DataFrame:
    ends = nodes.select("node", F.explode("ends").alias("conv_id"))
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / F.lit(IDS_PER_TEXT)).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(_hash_in_order, "node binary, ends_sha256 string")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    ``sequences`` comes from ``turn_sequences``, with one row per conversation; no turns at all are allowed.  The result has

    * ``conv_id``, the smallest member (the conversation whose first ``depth`` turns are the node), and ``parent_conv_id``,
    * ``n_convs`` members, ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    * ``saved_tokens``: words that need not be processed again if every node of the subtree is processed once,
    * ``ends_sha256`` of the comma-joined ids of the members that end there, in ascending order.

    An empty table gives no rows.
    """
    paths = stage(sequences.mapInArrow(_add_paths, f"conv_id long, turns {TURNS}, path array<binary>"), "conversation-paths")
    blocks = stage(paths.mapInArrow(_walk_blocks, "node binary, parent binary, depth long, words long, conv_id long, n_convs long, ends array<long>"), "trie-blocks")
    nodes = blocks.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    children = blocks.select("node", "parent").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")

    # What each conversation's own nodes add up to, from each of them downwards.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    leaf, saved = F.when(F.col("n_children") == 0, 1).otherwise(0), (F.col("n_convs") - 1) * F.col("words")
    own = nodes.select("node", "conv_id", "depth", F.sum(leaf).over(below).alias("leaves"), F.sum(saved).over(below).alias("saved"))
    totals = own.groupBy("conv_id").agg(F.min("depth").cast("int").alias("top"), F.max("leaves").alias("leaves"), F.max("saved").alias("saved")).where("top > 0")
    above = paths.select("conv_id", "path").join(totals, "conv_id").select(F.explode(F.slice("path", 1, F.col("top"))).alias("node"), "leaves", "saved")
    sums = above.unionByName(own.drop("conv_id", "depth")).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    # Written first, so that the children of one node can be split over many tasks.
    found = stage(nodes.join(sums, "node").join(_end_digests(blocks), "node", "left"), "trie-sums")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return found.join(parents, "parent", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest)
