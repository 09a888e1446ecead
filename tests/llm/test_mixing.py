import numpy as np
import pytest

from tessera.llm import mixing
from tessera.llm.mixing import flight, land, mix_sources, source_targets
from tessera.llm.staging import stage


def brute_force_targets(sizes, weights=(5, 2, 1), most=3):
    """Reshare what is above a limit, round by round."""
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_sources, left = {}, set(names), sum(sizes.values())
    while open_sources:
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > most * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources -= full
    return target


SIZES = {"b": 4000, "a": 100, "é": 90, "z": 50_000, None: 700, "empty": 0, "Z": 20}


def units(spark):
    draw = np.random.default_rng(8)
    rows = [(i * 10 + k, s, int(x)) for k, (s, total) in enumerate(SIZES.items()) for i, x in enumerate(draw.multinomial(total, draw.dirichlet(np.full(400, 0.3))))]
    return stage(spark.createDataFrame(rows, "unit long, source string, size long"), "test-units"), rows


def test_targets(spark):
    found = {r["source"]: r["target"] for r in source_targets(units(spark)[0]).collect()}
    assert found == pytest.approx(brute_force_targets(SIZES))


def test_flight_keeps_words_and_documents():
    draw = np.random.default_rng(9)
    share, size = draw.random(500), draw.integers(0, 2000, 500)
    out = flight(share, size, draw)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(share.sum(), abs=1e-5) and out @ size == pytest.approx(share @ size, rel=1e-6)
    assert set(land(out, size)) <= {0.0, 1.0}


def test_flight_respects_probabilities():
    share, size = np.array([0.2, 0.5, 0.8, 0.5, 0.4, 0.6]), np.array([1, 2, 3, 4, 5, 6])
    mean = np.mean([land(flight(share, size, np.random.default_rng(i)), size) for i in range(4000)], axis=0)
    assert mean == pytest.approx(share, abs=0.12)


@pytest.mark.parametrize("chunk", [5, 60, 50_000])
def test_sources_meet_their_targets(spark, monkeypatch, chunk):
    monkeypatch.setattr(mixing.balanced_sample, "__defaults__", (3, chunk))
    table, rows = units(spark)
    found = mix_sources(table).toPandas()
    assert len(found) == len(rows) and found["repeats"].between(0, 3).all()
    for _, own in found.groupby("source", dropna=False):
        assert (own["size"] * own["repeats"]).sum() == pytest.approx(own["target"].iloc[0], abs=max(3, 0.01 * own["target"].iloc[0]))
    again = mix_sources(table.repartition(3)).toPandas()
    assert (found.sort_values("unit")["repeats"].to_numpy() == again.sort_values("unit")["repeats"].to_numpy()).all()


def test_few_documents_of_very_different_lengths(spark):
    lengths = {"a": [1500, 900, 420, 130, 61, 17, 3], "b": [2300, 800, 790, 211, 45, 12, 9, 1], "c": [5000, 2100, 640, 333, 90, 7], "d": [700, 350, 120, 55, 21, 8, 2]}
    rows = [(i * 10 + k, s, x) for k, (s, own) in enumerate(lengths.items()) for i, x in enumerate(own)]
    found = mix_sources(stage(spark.createDataFrame(rows, "unit long, source string, size long"), "test-units")).toPandas()
    assert found["repeats"].between(0, 3).all()
    for _, own in found.groupby("source"):
        assert (own["size"] * own["repeats"]).sum() == pytest.approx(own["target"].iloc[0], rel=0.01)


def test_landing_changes_least():
    share, size = np.array([1, 0.5, 0, 1, 0.5, 0]), np.array([90, 10, 70, 50, 10, 3])
    assert sorted(land(share, size, near=1)[[1, 4]]) == [0, 1] and (land(share, size, near=1)[[0, 2, 3, 5]] == share[[0, 2, 3, 5]]).all()
    assert land(np.array([0.4]), np.array([100]), whole=2, most=3, near=1)[0] == 0


def test_odd_tables(spark):
    schema = "unit long, source string, size long"
    assert mix_sources(stage(spark.createDataFrame([], schema), "test-units")).count() == 0
    found = mix_sources(stage(spark.createDataFrame([(None, None, 0), (1, "a", 5), (1, "a", 5)], schema), "test-units")).collect()
    assert sorted((r["size"], r["repeats"]) for r in found) == [(0, 0), (5, 1), (5, 1)]


def test_word_count(spark):
    table = spark.createDataFrame([("a  b c\n\vd",), ("",), (None,)], "text string")
    assert [r[0] for r in table.select(mixing.word_count("text")).collect()] == [3, 0, 0]
