import math

from pyspark.sql import functions as F

from tessera.functions import keyed_hash_py
from tessera.operators.sampling import class_test_quotas, holdout_split, minibatch_assignment, stratified_split


def test_holdout_is_keyed_and_exhaustive(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in holdout_split(df, "k").collect()}
    b = {r["k"]: r["split"] for r in holdout_split(df.repartition(7), "k").collect()}
    assert a == b and len(a) == 2000
    assert all(s == ("test" if keyed_hash_py("42", k) % 100 >= 80 else "train") for k, s in a.items())


def test_quotas_largest_remainder():
    q = class_test_quotas({0: 9955, 1: 45}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 10000) and q == {0: 1991, 1: 9}
    q = class_test_quotas({0: 3, 1: 3, 2: 1}, 0.2)
    assert sum(q.values()) == 2 and q == {0: 1, 1: 1, 2: 0}


def test_stratified_matches_brute_force(spark):
    rows = [(k, 1 if k % 37 == 0 else 0) for k in range(3001)]
    df = spark.createDataFrame(rows, "k long, Class int")
    got = {r["k"]: r["split"] for r in stratified_split(df, "Class", "k").collect()}
    quotas = class_test_quotas({0: sum(1 for _, c in rows if c == 0), 1: sum(1 for _, c in rows if c == 1)})
    want = {}
    for c in (0, 1):
        keys = sorted((keyed_hash_py("42", k), k) for k, cc in rows if cc == c)
        test = {k for _, k in keys[: quotas[c]]}
        want.update({k: ("test" if k in test else "train") for _, k in keys})
    assert got == want
    assert sum(1 for s in got.values() if s == "test") == math.ceil(0.2 * 3001)


def test_minibatches_cover_every_row_each_epoch(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    mb = minibatch_assignment(df, "k", 5000, epochs=3, batch_size=1024)
    per_epoch = mb.groupBy("epoch").agg(F.count("*").alias("n"), F.countDistinct("k").alias("d"),
                                        F.max("batch").alias("mx")).collect()
    assert all(r["n"] == 5000 and r["d"] == 5000 and r["mx"] <= 4 for r in per_epoch)
