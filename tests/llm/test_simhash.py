import random

import numpy as np
import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.simhash import fingerprint, near_duplicates, near_links
from tests_llm_helpers import components


def test_fingerprint_equals_its_definition():
    draw = random.Random(2)
    for n in (0, 1, 3, 4, 5, 40):
        tokens = [draw.choice(["Ab", "cd", "É", "x1"]) for _ in range(n)]
        text = "\n ".join(tokens)
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, n - 3))] if n else []
        ones = [sum(xxhash.xxh64_intdigest(s, 42) >> bit & 1 for s in shingles) for bit in range(64)]
        assert fingerprint(text.encode(), 4) == sum(1 << i for i, x in enumerate(ones) if 2 * x > len(shingles))
    assert fingerprint(None, 4) == 0


def test_long_texts_are_hashed_in_chunks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000)).encode()
    whole = fingerprint(text, 4)
    monkeypatch.setattr(simhash, "CHUNK", 64)
    assert fingerprint(text, 4) == whole


@pytest.mark.parametrize("group_limit", [2, 50_000])
def test_components_equal_those_of_all_pairs(spark, group_limit):
    draw = random.Random(4)
    bits = [draw.getrandbits(64) for _ in range(30)]
    for _ in range(270):  # chains of variants, up to six bits from one to the next
        x = draw.choice(bits)
        for bit in draw.sample(range(64), draw.choice([1, 3, 4, 5, 6])):
            x ^= 1 << bit
        bits.append(x)
    bits = list(dict.fromkeys(bits))
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    expected = components(len(bits), [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4])
    links = near_links(spark.createDataFrame(list(zip(signed, range(len(bits)))), "bits long, node long"), 4, group_limit)
    assert components(len(bits), [tuple(r) for r in links.collect()]) == expected


def test_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.replace("word7 ", "other ")), (9, text.upper()), (4, "something else entirely here now"), (8, None), (7, " \n"), (None, text), (None, "no id at all on this row"), (5, text)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS bits", "2 AS node"), 4, 4).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"] is not None) == [(3, 3), (4, 4), (5, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert sorted((r["component_id"] is None, r["component_id"]) for r in found if r["doc_id"] is None) == [(False, 3), (True, None)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 4, 4).count() == 0


def test_fingerprints_without_an_id_link_others(spark, monkeypatch):
    bits = spark.createDataFrame([(5, 0b0), (None, 0b11), (3, 0b1111), (None, -1)], "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: bits)
    found = simhash.near_duplicates(bits, 4, 2).collect()
    assert {r["bits"]: r["component_id"] for r in found} == {0b0: 3, 0b11: 3, 0b1111: 3, -1: None}
