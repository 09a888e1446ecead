import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import quality, toxicity


def corpus(n, seed):
    """Made-up texts for the tests: some hold an insult, some are shouted; with toxic label and grade."""
    draw = random.Random(seed)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        sentences = [" ".join(draw.choices(words, k=8)) for _ in range(draw.randrange(1, 9))]
        toxic = draw.random() < 0.3
        if toxic:
            at = draw.randrange(len(sentences))
            sentences[at] += " " + draw.choice(["blockhead", "nitwit", "nitwits", "blockheaded"])
        text, grade = ". ".join(sentences) + ".", 2
        if draw.random() < 0.3:
            text, grade = text.upper().replace(" ", "!! "), 0
        elif draw.random() < 0.3:
            text, grade = text + " " + "CLICK!! " * 8, 1
        rows.append((i, text, int(toxic), grade))
    return rows


def arrays(rows):
    return pa.array([r[1] for r in rows]), np.array([r[2] for r in rows]), np.array([r[3] for r in rows])


def test_toxicity_of_held_out_texts(spark):
    rows, unseen = corpus(900, 1), corpus(400, 2)
    schema = "doc_id long, text string, toxic int, grade int"
    model = toxicity.train(spark.createDataFrame(rows, schema).drop("toxic"), spark.createDataFrame(rows, schema).select("doc_id", "toxic"))
    docs = spark.createDataFrame(unseen, schema).withColumn("score", F.lit("x"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model).collect()}
    assert np.mean([(found[i] >= 0.7) == toxic for i, _, toxic, _ in unseen]) > 0.97
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, s in found.items() if s < 0.7}
    hits = toxicity.offending_sentences(docs, model).collect()
    texts = {i: t.encode() for i, t, _, _ in unseen}
    assert np.mean(["nitwit" in r["sentence"].lower() or "blockhead" in r["sentence"].lower() for r in hits]) > 0.95
    assert all(texts[r["doc_id"]][r["start"] : r["end"]].decode() == r["sentence"] for r in hits)


def test_grades_of_held_out_texts(spark):
    rows, unseen = corpus(900, 3), corpus(400, 4)
    schema = "doc_id long, text string, toxic int, grade int"
    table = spark.createDataFrame(rows, schema)
    model = quality.train(table.drop("grade"), table.select("doc_id", "grade"), 3)
    assert model.thresholds[0] < model.thresholds[1]
    found = {r["doc_id"]: r for r in quality.grade_texts(spark.createDataFrame(unseen, schema), model, 1).collect()}
    assert np.mean([abs(found[i]["expected_grade"] - grade) < 0.5 for i, *_, grade in unseen]) > 0.9
    assert np.mean([(found[i]["tail_probability"] >= 0.5) == (grade >= 1) for i, *_, grade in unseen]) > 0.95


def test_noisy_or_equals_its_definition():
    odds, text = np.array([-2.0, 0.5, 3.0, -9.0]), np.array([0, 0, 2, 2])
    p = 1 / (1 + np.exp(-odds))
    assert np.allclose(toxicity.combine(odds, text, 3), [1 - (1 - p[0]) * (1 - p[1]), 0, 1 - (1 - p[2]) * (1 - p[3])])


def test_length_alone_makes_no_text_toxic():
    texts, toxic, _ = arrays(corpus(900, 5))
    model = toxicity.fit(texts, toxic)
    clean = [t for t, bad in zip(*arrays(corpus(600, 6))[:2]) if not bad]
    for n in (1_000, 10_000, 100_000):
        varied = [s for t in clean for s in t.as_py().split(". ")]
        long = ". ".join((varied * (n // len(varied) + 1))[:n])
        scores = toxicity._scores(pa.array([long, "The tea is warm. " * n, f"{long}. What a nitwit. {long}"]), model)
        assert scores[0] < 0.7 and scores[1] < 0.1 and scores[2] >= 0.7


def test_every_text_has_a_sentence():
    found = toxicity.sentences(pa.array([None, "One. Two words! ", "", "...", "Last"]))
    assert found.text.tolist() == [0, 1, 1, 2, 3, 4] and np.diff(found.starts).tolist() == [0, 1, 2, 0, 0, 1]
    assert toxicity.sentences(pa.array([], pa.string())).text.tolist() == []


def test_odd_tables(spark):
    rows = [(None, "blockhead"), (1, None), (2, ""), (3, "word " * 200_000), (3, "word " * 200_000)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    for table in (labels, labels.limit(0)):
        model = toxicity.train(docs, table)
        found = toxicity.score_texts(docs, model).collect()
        assert len(found) == 5 and all(0 <= r["score"] < 0.7 for r in found)
    model = quality.train(docs, labels.select("doc_id", F.col("toxic").alias("grade")), 3)
    found = quality.grade_texts(docs, model, 1).collect()
    assert len(found) == 5 and all(0 <= r["tail_probability"] <= 1 for r in found)
    assert toxicity.score_texts(docs.limit(0), toxicity.train(docs, labels)).count() == quality.grade_texts(docs.limit(0), model, 1).count() == 0
