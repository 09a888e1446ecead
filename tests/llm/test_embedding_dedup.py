import math

import numpy as np
import pytest

from tessera.llm.embedding_dedup import near_vectors
from tests_llm_helpers import components


@pytest.mark.parametrize("tile", [16, 2048])
def test_links_equal_brute_force(spark, tile):
    draw = np.random.default_rng(11)
    centres = draw.standard_normal((120, 32))
    vectors = [centres[i % 120] * draw.uniform(0.5, 3) + draw.standard_normal(32) * 0.12 for i in range(500)]
    vectors += [centres[0] + draw.standard_normal(32) * 0.05 for _ in range(150)]  # one large group
    vectors += [vectors[3]] * 20
    whole = np.stack([x / np.linalg.norm(x) for x in vectors])
    close = whole @ whole.T >= 0.95
    np.fill_diagonal(close, False)
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS node", "2 AS copies").repartition(4), 0.95, tile=tile).toPandas().set_index("vec_id").sort_index()
    assert len(found) == len(vectors)
    assert found["n_links"].sum() >= 0.99 * close.sum() and (found["n_links"] <= close.sum(axis=1)).all()
    expected = components(len(vectors), list(zip(*np.nonzero(close))))
    assert (found["component_id"] == expected).mean() > 0.99


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1e-30, 0.0]), (3, [1e300, 1.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [float("inf"), 1.0]), (10, [1.0]), (None, [1.0, 0.0]), (11, [1.0, 0.0]), (11, [1.0, 0.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    by_id = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert len(found) == len(rows)
    assert by_id == {1: (5, 1), 2: (5, 1), 3: (5, 1), 11: (5, 1), None: (5, 1), **{i: (0, i) for i in range(4, 11)}}
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_without_an_id_link_others(spark):
    turn = lambda degrees: [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]
    rows = [(5, turn(0)), (None, turn(12)), (3, turn(24)), (None, turn(180)), (None, turn(185))]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 1, 3), (None, 2, 3), (3, 1, 3), (None, 1, None), (None, 1, None)], key=str)
