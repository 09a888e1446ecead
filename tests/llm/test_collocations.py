import random
import re
from collections import Counter

import pytest

from tessera.llm import collocations as module
from tessera.llm.collocations import collocations


def brute_force(rows, wanted, min_count=10):
    """All phrases counted and scored one by one with Python's exact integers."""
    counts = {}
    for lang, text in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]+", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for length in (1, 2, 3):
                own.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, own in counts.items():
        total = sum(n for p, n in own.items() if len(p) == 1)
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= min_count}
        inside = Counter()
        for p, n in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], n)
        scored = []
        for p, a in frequent.items():
            if len(p) == 2 and 100 * inside[p] >= 50 * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(out)


def texts():
    draw = random.Random(9)
    vocabulary = ["The", "a", "of", "new", "york", "City", "é", "ça", "x-y", "　", "<b>", "10", "rare"]
    phrases = ["new York city", "hot dog", "of the", "well known fact", "Ça va"]
    rows = []
    for _ in range(600):
        words = [draw.choice(phrases) if draw.random() < 0.2 else draw.choice(vocabulary) for _ in range(draw.randrange(25))]
        rows.append((draw.choice(["en", "fr", None, "und", ""]), "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for w in words)))
    return rows + [("en", None), ("en", ""), ("de", "a b c"), ("en", "ha " * 40_000), ("xx", "one two three " * 12)] + rows[:5]


@pytest.mark.parametrize("wanted, step", [(2000, 4), (5, 1), (40, 1)])
def test_phrases_equal_a_brute_force_version(spark, monkeypatch, wanted, step):
    monkeypatch.setattr(module, "FIRST_STEP", step)
    monkeypatch.setattr(module, "FURTHER_STEP", 2)
    docs = spark.createDataFrame(texts(), "lang string, text string").selectExpr("*", "1 AS a", "2 AS n", "3 AS lang_key").repartition(5)
    assert sorted(map(tuple, collocations(docs, wanted).collect())) == brute_force(texts(), wanted)


def test_scores_stay_exact_beyond_64_bits(spark):
    n, l, r = 10**14 - 3, 10**14 + 7, 10**14 - 1
    found = spark.createDataFrame([(n, l, r)], "n long, l long, r long").select(module._millionths("n", "l", "r"), module._millionths("n", "l")).first()
    assert tuple(found) == (1_000_000 * n * n // (l * r), 1_000_000 * n // l)


def test_empty_table_and_invalid_utf8(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    broken = spark.createDataFrame([(bytearray(b"\xff b " * 20),)], "raw binary").selectExpr("'en' AS lang", "CAST(raw AS string) AS text")  # made up for the test
    assert collocations(broken).count() == 2
