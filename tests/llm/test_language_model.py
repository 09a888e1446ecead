import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model
from tessera.llm.language_model import HELD_OUT, TRAIN, TUNE, score_texts


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def pairs(text):
    own = tokens(text)
    return list(zip([None, *own], own))


def brute_force(rows, buckets=language_model.CONTEXTS):
    """The same model from plain counts, with expectation-maximisation over single tokens."""

    def counts(parts):
        own = [t for _, t, p in rows if p in parts]
        return Counter(w for t in own for w in tokens(t)), Counter(x for t in own for x in pairs(t))

    def base(single, word):
        return (single[word] + 0.5) / (sum(single.values()) + 0.5 * (len(single) + 1))

    single, double = counts({TRAIN})
    events = [(single[v].bit_length(), double[v, w] / max(single[v], 1), base(single, w)) for _, t, p in rows if p == TUNE for v, w in pairs(t)]
    weight = [0.0] + [0.5] * (buckets - 1)
    for _ in range(500):
        for k in {b for b, _, _ in events} - {0}:
            own = [(weight[k] * m / (weight[k] * m + (1 - weight[k]) * u)) for b, m, u in events if b == k]
            weight[k] = min(sum(own) / len(own), 1 - 1e-6)
    seen = {b for b, _, _ in events}
    for k in range(1, buckets):
        if k not in seen:
            weight[k] = weight[k - 1]
    single, double = counts({TRAIN, TUNE})
    out = {}
    for i, t, _ in rows:
        k = [(weight[single[v].bit_length()], double[v, w] / max(single[v], 1), base(single, w)) for v, w in pairs(t)]
        out[i] = (len(k), sum(single[w] > 0 for w in tokens(t)), sum(math.log10(u) for _, _, u in k), sum(math.log10(a * m + (1 - a) * u) for a, m, u in k))
    return out


@pytest.mark.parametrize("block", [50, 1 << 20])
def test_scores_equal_a_brute_force_model(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 400)
    draw = random.Random(1)
    follow = {w: draw.sample("the cat sat on a mat É or dog ran".split(), 3) for w in "the cat sat on a mat É or dog ran".split()}
    rows = []
    for i in range(150):
        word, text = "the", []
        for _ in range(draw.randrange(25)):
            word = draw.choice(follow[word])
            text.append(word.upper() if draw.random() < 0.2 else word)
        rows.append((i, " ".join(text), (TRAIN, TRAIN, TRAIN, TUNE, HELD_OUT)[i % 5]))
    rows += [(150, None, HELD_OUT), (151, "", TRAIN), (152, "never-seen " * 40, HELD_OUT)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3), F.col("part")).collect()
    expected = brute_force([(i, t, p) for i, t, p in rows])
    assert len(found) == len(rows)
    gain = 0
    for r in found:
        n, known, base, score = expected[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (n, known)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] == pytest.approx(score, rel=5e-3, abs=1e-3)
        gain += (r["score"] - r["base_score"]) * (r["held_out"] and r["doc_id"] < 150)
    assert gain > 0


def test_odd_tables(spark):
    schema = "doc_id long, text string, block string, score int"
    odd = spark.createDataFrame([(None, "a b", "x", 1), (1, "a b", "x", 1), (1, "a b", "x", 1)], schema)
    found = score_texts(odd, F.lit(TRAIN)).collect()
    assert len(found) == 3 and len({r["score"] for r in found}) == 1 and {r["train_tokens"] for r in found} == {9}
    assert all(r["score"] == r["base_score"] for r in found)  # nothing to tune with
    assert score_texts(odd.limit(0), F.lit(TRAIN)).count() == 0


def test_totals_beyond_32_bits():
    vocabulary = np.array([7, language_model.END_HASH], np.uint64)
    block = language_model._Block({"ids": [1], "parts": [TRAIN], "lengths": [2], "vocabulary": vocabulary.tobytes(), "codes": language_model._pack(np.array([0, 1]))})
    counts = language_model._pack(np.array([3_000_000_000, 5]))
    asked = pa.table({"shard": [0, 0], "block": [1, 2], "tuning": [True, False], "pairs": [False, False], "keys": [vocabulary.tobytes()] * 2, "counts": [counts] * 2})
    replies = language_model._add_up(asked)
    own = replies.filter(pa.compute.equal(replies.column("block"), 1))
    assert language_model._answered(block, own, False, 1, "total").tolist() == [6_000_000_000, 10]
    assert language_model._answered(block, own, False, 1, "train").tolist() == [3_000_000_000, 5]
