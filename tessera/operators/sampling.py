"""Repeatable splits and mini-batch assignment.

Every split is a pure function of a row's key through the keyed MD5 hash, so
it does not depend on partitioning, task order or re-execution.  The exact-size
stratified split takes each class's rows up to a cut-off hash, which is found from
counts per hash prefix, so no task has to order a whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import keyed_hash

SPLIT_SEED = "42"


def holdout_bucket(key: Column, seed: str = SPLIT_SEED) -> Column:
    """``h(seed, key) mod 100``."""
    return F.pmod(keyed_hash(seed, key), F.lit(100)).cast("int")


def holdout_split(df: DataFrame, key: str, seed: str = SPLIT_SEED, test_from: int = 80) -> DataFrame:
    """Adds ``bucket`` and ``split`` ('test' when bucket >= ``test_from``, else 'train')."""
    bucket = holdout_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") >= test_from, F.lit("test")).otherwise(F.lit("train"))
    )


def train_test(df: DataFrame, key: str, seed: str = SPLIT_SEED, test_from: int = 80):
    """The (train, test) pair of :func:`holdout_split`, without helper columns."""
    bucket = holdout_bucket(F.col(key), seed)
    return df.filter(bucket < test_from), df.filter(bucket >= test_from)


def class_test_quotas(counts: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Exact test rows per class: ``t = ceil(share * n)``, apportioned by largest remainder.

    Each class first gets ``floor(t * n_c / n)``; the missing rows go one each to
    classes in descending order of the dropped fraction, ties to the smaller class.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(Fraction(str(test_share)) * n)
    quotas, remainders = {}, []
    for c, n_c in counts.items():
        # integer arithmetic: t * n_c / n
        q, r = divmod(t * n_c, n)
        quotas[c] = q
        remainders.append((-r, c))
    missing = t - sum(quotas.values())
    for _, c in sorted(remainders)[:missing]:
        quotas[c] += 1
    return quotas


def _in_order(df: DataFrame, key: str, seed: str) -> Column:
    """What rows are ranked by: their keyed hash, then the key."""
    return F.struct(keyed_hash(seed, F.col(key)).alias("hash"), F.col(key).alias("key"))


def class_cut_offs(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: str = SPLIT_SEED,
                   prefix_bits: int = 14) -> tuple[dict, dict]:
    """Test rows per class, and each class's last test row as ``(hash, key)``.

    Rows are counted by class and hash prefix (at most ``2**prefix_bits`` counts per class, whatever the
    size of the data).  The counts tell in which prefix a class reaches its quota; only the rows
    of that prefix are then put in order.
    """
    order = _in_order(df, key, seed)
    rows = df.select(F.col(label).alias("class"), order.alias("at")).withColumn("prefix", F.shiftright("at.hash", 32 - prefix_bits))
    sizes: dict = {}
    for r in rows.groupBy("class", "prefix").count().collect():
        sizes.setdefault(r["class"], {})[r["prefix"]] = r["count"]
    quotas = class_test_quotas({c: sum(own.values()) for c, own in sizes.items()}, test_share)
    edges = []
    for c, own in sizes.items():
        left = quotas[c]
        for prefix, n in sorted(own.items()):
            if 0 < left <= n:
                edges.append((c, prefix, left))
            left -= n
    if not edges:
        return quotas, {}
    edge = F.broadcast(df.sparkSession.createDataFrame(edges, f"class {df.schema[label].dataType.simpleString()}, prefix bigint, place bigint"))
    place = F.row_number().over(Window.partitionBy("class").orderBy("at"))
    last = rows.join(edge, ["class", "prefix"]).withColumn("found", place).where("found = place").collect()
    return quotas, {r["class"]: (r["at"]["hash"], r["at"]["key"]) for r in last}


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: str = SPLIT_SEED) -> DataFrame:
    """Exact-size split keeping class shares (see :func:`class_test_quotas`).

    Within a class the test rows are those with the smallest ``h(seed, key)``,
    ties to the smaller key.  Adds ``split``, which each row gets by comparison with its class's
    cut-off, without a shuffle.  ``df`` is read three times, twice for ``label`` and ``key`` only.
    """
    _, cut_offs = class_cut_offs(df, label, key, test_share, seed)
    at, is_test = _in_order(df, key, seed), F.lit(False)
    for c, (last_hash, last_key) in cut_offs.items():
        last = F.struct(F.lit(last_hash).cast("bigint").alias("hash"), F.lit(last_key).cast(df.schema[key].dataType).alias("key"))
        is_test = is_test | ((F.col(label) == F.lit(c)) & (at <= last))
    return df.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def minibatch_assignment(train: DataFrame, key: str, n_train: int, epochs: int = 10, batch_size: int = 1024,
                         seed: str = SPLIT_SEED) -> DataFrame:
    """One row per training key and epoch with ``batch = h(seed/epoch, key) mod B``.

    ``B = ceil(n_train / batch_size)``; batches hold ``batch_size`` rows on
    average and may be empty.
    """
    n_batches = max(1, math.ceil(n_train / batch_size))
    epoch_col = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    return train.select(key, epoch_col).withColumn(
        "batch",
        F.pmod(keyed_hash(F.concat(F.lit(f"{seed}/"), F.col("epoch").cast("string")), F.col(key)),
               F.lit(n_batches)).cast("int"),
    )


def batch_columns(df: DataFrame, key: str, n_train: int, epochs: int = 10, batch_size: int = 1024,
                  seed: str = SPLIT_SEED) -> DataFrame:
    """The same batches as :func:`minibatch_assignment`, as columns ``batch_1..batch_E``."""
    n_batches = max(1, math.ceil(n_train / batch_size))
    cols = [
        F.pmod(keyed_hash(f"{seed}/{e}", F.col(key)), F.lit(n_batches)).cast("int").alias(f"batch_{e}")
        for e in range(1, epochs + 1)
    ]
    return df.select("*", *cols)
