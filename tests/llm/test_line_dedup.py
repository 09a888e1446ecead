import hashlib
import random

import pytest

from tessera.llm import line_dedup
from tessera.llm.line_dedup import digests, drop_repeated_lines


def brute_force(rows, min_chars=10, min_docs=2):
    def key(line):
        line = line.strip(" \t\n\r\v\f")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(i)
    first = {k: min(ids) for k, ids in holders.items() if len(ids) >= min_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or first.get(key(x), i) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_docs, very_common", [(2, 10_000), (2, 3), (4, 10_000), (60, 3)])
def test_lines_equal_a_brute_force_version(spark, monkeypatch, min_docs, very_common):
    monkeypatch.setattr(line_dedup, "VERY_COMMON", very_common)
    draw = random.Random(6)
    pool = ["A line that many documents have", "  a LINE that many documents have\t", "short", "", "ÉÉÉÉÉÉÉÉÉÉ", "ééééééééé", "ten chars!", "own"]
    rows = [(i, "\n".join(draw.choice(pool) + ("" if draw.random() < 0.7 else str(draw.randrange(30))) for _ in range(draw.randrange(9)))) for i in range(120)]
    rows += [(None, pool[0]), (None, pool[0]), (3, rows[3][1]), (200, None), (201, ""), (202, "\n".join([pool[0]] * 5000)), (203, pool[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS first", "2 AS repeated").repartition(5)
    found = drop_repeated_lines(table, min_docs=min_docs)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows, min_docs=min_docs)
    assert {(r["doc_id"], r["kept_sha256"]) for r in digests(found).collect()} == {(i, hashlib.sha256(t.encode()).hexdigest()) for i, t, _, _ in brute_force(rows, min_docs=min_docs)}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bytes_that_are_not_utf8_stay(spark):
    table = spark.sql("SELECT id AS doc_id, CAST(CONCAT(X'FFFE80', CAST('\\na line in both texts' AS BINARY)) AS STRING) AS text FROM range(2)")
    found = drop_repeated_lines(table).selectExpr("doc_id", "hex(text)", "n_dropped").collect()
    assert sorted((i, x[:6], len(x), n) for i, x, n in found) == [(0, "FFFE80", 48, 0), (1, "FFFE80", 6, 1)]
