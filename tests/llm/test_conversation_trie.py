import hashlib
import random
import re

from tessera.llm import conversation_trie
from tessera.llm.conversation_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """Every node of the trie from plain tuples of turns."""
    found = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            found.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(own)) for c, own in found.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for node, own in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(m[:-1] == n for m in subtree if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def conversations():
    """Made-up chat turns with shared beginnings, copies, missing values and equal turn numbers."""
    draw = random.Random(3)
    rows = []
    for c in range(150):
        for turn in range(draw.randrange(1, 6)):
            rows.append((c * 7 - 300, turn, draw.choice(["user", "assistant", None]), draw.choice(["hello there", "how are\tyou ?", "", None, "é  b"])))
    rows += [(5000, None, "user", "first"), (5000, 0, "user", "b"), (5000, 0, "user", "a"), (5000, 0, "user", "a"), (None, 0, "user", "lost")]
    rows += [(c, 0, "user", "the same question") for c in range(6000, 6100)]
    return rows


def test_trie_equals_a_brute_force_version(spark, monkeypatch):
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "2 AS words").repartition(5)
    assert sorted(map(tuple, prefix_trie(turn_sequences(turns)).collect()), key=repr) == brute_force(rows)


def test_blocks_of_any_size_give_the_same_nodes():
    paths = [{"conv_id": c, "turns": [{"turn": bytes([t]), "words": t} for t in own], "path": [bytes(own[:d]) for d in range(len(own) + 1)]} for c, own in enumerate([[1, 2, 3], [1, 2], [1], [], [1, 2, 3], [2, 2]])]
    nodes = {(depth, conv_id): (n, ends) for _, _, depth, _, conv_id, n, ends in conversation_trie.walk(paths)}
    assert nodes == {(0, 0): (6, [3]), (1, 0): (4, [2]), (2, 0): (3, [1]), (3, 0): (2, [0, 4]), (1, 5): (1, []), (2, 5): (1, [5])}


def test_conversations_without_turns_and_empty_tables(spark):
    turns = turn_sequences(spark.createDataFrame(conversations(), SCHEMA))
    empty = turns.selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    (root,) = prefix_trie(empty).collect()
    assert (root["n_convs"], root["n_leaves"], root["n_children"]) == (turns.count(), 1, 0)
    assert prefix_trie(turns.limit(0)).count() == 0
