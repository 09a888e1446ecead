import numpy as np
import pytest

import corpus_pipeline
from tessera.llm.sharding import first_map, latest_version, load_map, rebalance, shard_rows


def test_rebalancing_moves_few_slots():
    sizes = np.random.default_rng(1).lognormal(10, 1, 4096)
    before = first_map(8)
    after = rebalance(before, sizes, 8)
    load = np.bincount(after, sizes)
    assert load.max() - load.min() <= 1e-4 * load.mean()
    assert (before != after).mean() < 0.1
    assert (rebalance(after, sizes, 8) == after).all()
    grown = rebalance(after, sizes, 9)
    assert np.bincount(grown, sizes, 9).min() > 0.99 * sizes.sum() / 9


def test_rebalancing_nothing():
    assert (rebalance(first_map(3, 9), np.zeros(9), 3) == first_map(3, 9)).all()


def test_shards_are_even_and_places_gapless(spark, scratch):
    rows = [(i, 50 + i * 37 % 1000) for i in range(3000)] + [(None, 5), (None, None), (7, 60), (7, 60)]
    table = spark.createDataFrame(rows, "doc_id long, size long").selectExpr("*", "'x' AS n", "'y' AS bytes")
    found = shard_rows(table, "size", ["doc_id", "size"], 8, scratch).toPandas()
    assert len(found) == len(rows) and set(table.columns) <= set(found.columns)
    load = found.groupby("shard")["size"].sum()
    assert len(load) == 8 and load.max() - load.min() < 0.01 * load.mean()
    for _, own in found.groupby("shard"):
        assert sorted(own["place"]) == list(range(len(own)))
    shard_of = load_map(spark, scratch, 1)
    assert (shard_of[found["virtual_slot"]] == found["shard"]).all()
    assert (load_map(spark, scratch, 0) == first_map(8)).all()


def test_stored_map_is_edited(spark, scratch):
    table = spark.createDataFrame([(i, 50 + i * 37 % 1000) for i in range(2000)], "doc_id long, size long")
    first = shard_rows(table, "size", ["doc_id"], 8, scratch).toPandas().set_index("doc_id")["shard"]
    assert latest_version(spark, scratch) == 1
    again = shard_rows(table, "size", ["doc_id"], 8, scratch).toPandas().set_index("doc_id")["shard"]
    assert latest_version(spark, scratch) == 1 and (first == again[first.index]).all()
    more = table.union(spark.createDataFrame([(i, 700) for i in range(2000, 2200)], table.schema))
    moved = shard_rows(more, "size", ["doc_id"], 8, scratch).toPandas().set_index("doc_id")["shard"]
    assert latest_version(spark, scratch) == 2 and (first != moved[first.index]).mean() < 0.1
    fewer = shard_rows(more, "size", ["doc_id"], 5, scratch).toPandas()
    load = fewer.groupby("shard")["size"].sum()
    assert len(load) == 5 and load.max() - load.min() < 0.01 * load.mean()
    with pytest.raises(ValueError, match="slots"):
        shard_rows(more, "size", ["doc_id"], 5, scratch, slots=16)


def test_columns_with_the_names_of_new_ones_stay(spark, scratch):
    table = spark.createDataFrame([(i, 10, -1, -2, -3, "x") for i in range(50)], "doc_id long, size long, shard int, Place int, start int, virtual_slot string")
    found = shard_rows(table, "size", ["doc_id"], 4, scratch)
    assert found.columns == [*table.columns, "virtual_slot_", "shard_", "place_"]
    assert {tuple(r)[2:6] for r in found.collect()} == {(-1, -2, -3, "x")}


def test_empty_table(spark, scratch):
    assert shard_rows(spark.createDataFrame([], "doc_id long, size long"), "size", ["doc_id"], 8, scratch).count() == 0


def test_shards_hold_whole_documents(spark):
    rows = [(i, f"text {i} " * (i % 7), "en", "web", i) for i in range(200)] + [(None, None, None, "web", 0), (7, "again", "de", "books", 5), (7, "again", "de", "books", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
    found = corpus_pipeline.shard(spark, docs, "")
    assert found.columns == [*docs.columns, "shard", "place"]
    placed = [tuple(r) for r in found.collect()]
    assert sorted((r[:5] for r in placed), key=str) == sorted(rows, key=str)
    assert len({r[5:] for r in placed}) == len(rows)
