import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import decontamination
from tessera.llm.decontamination import build_index, contaminated, drop_contaminated, matches, search, split_items

draw = random.Random(12)
VOCABULARY = [f"w{i}" for i in range(400)]


def sentence(n):
    return " ".join(VOCABULARY[min(int(draw.expovariate(0.02)), 399)] for _ in range(n))


ITEMS = [{"item_id": i, "question": sentence(draw.randrange(6, 40)), "answer": sentence(draw.randrange(5, 12))} for i in range(150)]
ITEMS += [{"item_id": 150, "question": sentence(200), "answer": ""}, {"item_id": 151, "question": None, "answer": ""}, {"item_id": 152, **{k: ITEMS[0][k] for k in ("question", "answer")}}]


@pytest.mark.parametrize("threshold", [0.2, 0.5])
def test_search_equals_exhaustive_scoring(threshold):
    index = build_index(ITEMS)
    for _ in range(60):
        query = sorted(draw.sample(range(len(index.terms)), 60))
        scores = np.zeros(len(index.owner))
        for t in query:
            ids, weights, _ = index.postings[t]
            scores[ids] += weights
        expected = {i: s for i, s in enumerate(scores.tolist()) if s >= threshold}
        assert search(index, query, threshold) == pytest.approx(expected)


def test_no_match_is_lost_before_the_search(monkeypatch):
    texts = pa.array([sentence(300) + (" " + ITEMS[i % 150]["question"].upper() + "?! " + ITEMS[i % 150]["answer"] if i % 3 else "") + " " + sentence(90) for i in range(90)])
    index = build_index(ITEMS)
    found = {(t, item.item_id) for t, item, *_ in matches(texts, index, 0.5, 0.8)}
    assert {(i, i % 150) for i in range(90) if i % 3} <= found
    monkeypatch.setattr(decontamination, "COMMON_WEIGHT", 1.1)  # nothing is ruled out by rare terms, all passages are searched
    assert {(t, item.item_id) for t, item, *_ in matches(texts, build_index(ITEMS), 0.5, 0.8)} <= found


@pytest.mark.parametrize("index_bytes", [2000, 8 << 20])
def test_documents(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    leak = f"{ITEMS[3]['question']}. {ITEMS[3]['answer']}"
    rows = [(1, sentence(100)), (2, f"{sentence(50)}\n{leak}\n{sentence(70)}"), (2, f"{leak}"), (3, None), (4, ""), (5, ITEMS[150]["question"]), (None, leak), (6, ITEMS[3]["question"]), (7, sentence(50_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("'x' AS item_id", "doc_id", "text", "1 AS score")
    items = spark.createDataFrame(ITEMS, "item_id long, question string, answer string")
    found = [(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()]
    assert sorted(found, key=str) == [(2, 3), (2, 3), (5, 150), (None, 3)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 6, 7]
    assert contaminated(docs.limit(0), items).count() == 0 and contaminated(docs, items.limit(0)).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_items_given_as_one_text(spark):
    rows = [(1, "What is the name of it? It is the old red barn."), (2, "One sentence only with some words"), (3, "Is it? No."), (4, None)]
    found = {r["item_id"]: (r["question"], r["answer"]) for r in split_items(spark.createDataFrame(rows, "item_id long, text string")).collect()}
    assert found[1] == ("What is the name of it? ", "It is the old red barn.")
    assert found[2] == (rows[1][1], "") and found[3] == (rows[2][1], "")
    assert not found[4][0]


def test_items_of_any_length_are_split(spark):
    long = "word " * 100_000
    texts = [f"A question? {long}", f"{long}. And this is the short answer", long, f"{long}\nthis line is the last one", "x" * 500_000 + " and no more words", f"Is it so?\n{long}end ?"]
    found = {r["item_id"]: r["answer"] for r in split_items(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")).collect()}
    assert found == {0: long, 1: "And this is the short answer", 2: "", 3: "this line is the last one", 4: "", 5: ""}


def test_split_follows_the_pattern_for_the_last_sentence(spark):
    pattern = re.compile(r"(?s)^.*[.!?\n]\s*((?:[^\s.!?]+\s+){4,}[^\s.!?]+[.!?]?\s*)$", re.ASCII)
    texts = ["".join(draw.choice(["a", "bc ", " ", " d e f g h", "\n", ".", "? ", "!", "é "]) for _ in range(draw.randrange(14))) for _ in range(3000)]
    found = {r["item_id"]: r["answer"] for r in split_items(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")).collect()}
    assert found == {i: m[1] if (m := pattern.match(t)) else "" for i, t in enumerate(texts)}


def test_one_changed_word_hides_no_item(spark):
    text = f"{sentence(30).capitalize()}. {sentence(9).capitalize()}."
    items = split_items(spark.createDataFrame([(1, text)], "item_id long, text string"))
    words = text.split()
    # Made-up leaks: the item with another word in place of one of its last sentence's.
    changed = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(30, 39)]
    docs = spark.createDataFrame([(i, f"{sentence(80)}. {t} {sentence(80)}") for i, t in enumerate(changed)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in contaminated(docs, items).collect()) == list(range(9))
    assert drop_contaminated(docs, items).count() == 0
