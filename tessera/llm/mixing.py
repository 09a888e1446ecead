"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words.  Its documents are all taken the same whole
number of times, plus once more with a probability that makes up the rest.  The
cube method (Deville and Tillé, "Efficient balanced sampling", 2004) turns these
probabilities into decisions: it moves those of three documents at a time along
the direction that changes neither the expected words nor the expected
documents, until one of them is 0 or 1.  Only a few documents are left to land: all
choices for them are compared.

Large sources are cut into chunks that are decided in parallel; what each chunk
leaves open goes through the same steps together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.session import broadcast_if_small

CHUNK = 2_000
MOST_REPEATS = 3
#: The last few units of a source are settled together, by comparing all choices.
LANDING = 8
#: A source's words may be this part of its target off before documents are taken more or less often than their share says.
NEAR = 0.001
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, n, target)``: shares of all words by weight, at most ``most`` times what a source has.

    Weights repeat over the sources by code point, null last.  What a source cannot take
    goes to the others by weight, until no target is above its limit: all targets are then the lesser of
    the limit and one common level times the weight, and the level is the largest reached while
    sources fill up in the order of limit by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1))
    weighted = weighted.withColumn("limit", most * F.col("source_size").cast("double"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levels.select("source", "source_size", "n", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def flight(share: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move ``share`` to 0 or 1 for all but at most two units, keeping the sums of ``share`` and ``share * size``."""
    out = share.astype(float)
    draws = random.random(len(out) + 1)  # each step settles a unit
    shares, sizes = out.tolist(), size.astype(float).tolist()
    waiting = [i for i, x in enumerate(shares) if 0 < x < 1][::-1]
    held: list[int] = []
    turn = 0
    while True:
        while len(held) < 3 and waiting:
            held.append(waiting.pop())
        if len(held) < 3:
            return np.array(shares)
        a, b, c = held
        direction = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(direction):
            direction = (1.0, -1.0, 0.0)
        up = min((1 - shares[i] if d > 0 else shares[i]) / abs(d) for i, d in zip(held, direction) if d)
        down = min((shares[i] if d > 0 else 1 - shares[i]) / abs(d) for i, d in zip(held, direction) if d)
        step = up if draws[turn] * (up + down) < down else -down
        turn += 1
        for i, d in zip(held, direction):
            moved = shares[i] + step * d
            shares[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        held = [i for i in held if 0 < shares[i] < 1]


def land(share: np.ndarray, size: np.ndarray, whole: int = 0, most: int = 1, near: float = np.inf) -> np.ndarray:
    """Settle the few units that the flight left open, so that the words come close to what was expected.

    Two open units seldom add up to the expected words.  A few settled units of different sizes are
    therefore opened again, and all choices for these ``LANDING`` units together are compared.  Every unit is taken
    ``whole`` times beside its share, and 0 to ``most`` times in all.  Of the choices at most ``near`` words off, the one
    that changes the shares least is taken; if there is none, the closest.
    """
    open_units = np.flatnonzero((share > 0) & (share < 1))
    if not len(open_units):
        return share
    settled = np.flatnonzero((share <= 0) | (share >= 1))
    settled = settled[np.argsort(-size[settled], kind="stable")]
    # Few documents hold most words: places by size grow by a constant factor, from the largest document on.
    places = np.geomspace(1, max(1, len(settled)), LANDING - len(open_units)).astype(int) - 1 if len(settled) > LANDING else np.arange(min(len(settled), LANDING - len(open_units)))
    free = np.concatenate([open_units, settled[np.unique(places)]])
    least = max(0, min(whole - 1, most - 3))
    levels = np.arange(least, min(most, least + 3) + 1) - whole
    choices = np.stack(np.meshgrid(*[levels] * len(free), indexing="ij"), axis=-1).reshape(-1, len(free))
    off = np.abs(choices @ size[free] - share[free] @ size[free])
    changed = ((choices - share[free]) ** 2).sum(axis=1)
    out = share.copy()
    out[free] = choices[np.lexsort([changed, np.where(off <= near, 0, off)])[0]]
    return out


def _decide(last: bool, most: int):
    def run(units: pd.DataFrame) -> pd.DataFrame:
        # The largest go first, so that small ones are left to round.
        units = units.sort_values(["size", "unit"], ascending=[False, True], kind="stable")
        size = units["size"].to_numpy()
        share = flight(units["share"].to_numpy(), size, np.random.default_rng([len(units), int(size.sum())]))
        if last:
            share = land(share, size, int(units["whole"].iloc[0]), most, NEAR * units["target"].iloc[0])
        return units.assign(share=share)

    return run


def balanced_sample(units: DataFrame, largest: int, most: int = MOST_REPEATS, chunk: int = CHUNK) -> DataFrame:
    """``units`` with every ``share`` turned into a whole number, balanced within each source.

    That number is 0 or 1 but for a few units per source, with which the words are brought close to the target.

    ``units`` has ``(unit, source, size, share, whole, target, n)`` and any other columns; ``whole`` is how often the source's
    units are taken in any case, ``n`` the number of these and ``largest`` the largest ``n``.  They say into how many chunks to cut, and how often leftovers have to be gathered.
    """
    done, n = [], F.col("n")
    while largest > chunk:
        part = F.pmod(F.xxhash64("unit"), F.ceil(n / chunk))
        units = stage(units.groupBy("source", part.alias("part")).applyInPandas(_decide(False, most), units.schema), "mix")
        done.append(units.where("share IN (0, 1)"))
        units = units.where("share NOT IN (0, 1)")
        n, largest = 2 * F.ceil(n / chunk), 2 * -(-largest // chunk)  # each chunk leaves two at most
    sample = units.groupBy("source").applyInPandas(_decide(True, most), units.schema)
    for part in done:
        sample = sample.union(part)
    return sample


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = MOST_REPEATS) -> DataFrame:
    """``(unit, source, size, source_size, target, repeats)``: how often to take each unit so that sources meet their targets.

    ``sized`` is a stored table ``(unit, source, size)``.  A null source is a source of its own.
    Units of size 0 are taken like others.  A source without words has a target of 0 and is not
    taken.  Repeated rows are decided one by one.  An empty table gives no rows.  The choice
    depends only on the rows, so repeated runs agree.
    """
    targets = stage(source_targets(sized, weights, most), "mix-targets")
    rate = F.least(F.lit(float(most)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rates = targets.select(F.col("source").alias("s"), "source_size", "target", "n", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("share"))
    units = sized.join(broadcast_if_small(rates, 100_000), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    largest = targets.agg(F.max("n")).first()[0] or 0
    return balanced_sample(units, largest, most).select("unit", "source", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("long").alias("repeats"))
