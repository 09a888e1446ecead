"""Collocations: phrases of two or three words that occur together more often than their parts would by chance.

Phrases grow word by word.  A phrase occurs at most as often as its beginning, and
each of its parts at least as often as the phrase, so the count of a beginning
bounds the score of everything that starts with it.  All pairs of frequent words are counted; of the
triples only those that may still matter.  The pairs with the best bounds are
expanded first, and more follow only while a language's last place is not settled.

Texts stay where they are: each pass reads them again and shuffles counts alone.
What a pass looks for is sent as a bitmap of fixed size.  It lets some other phrases
through, which are then counted as well, so its size costs time but no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.llm.textops import LOWER, Words, mix, parts, text_bytes, words

#: Bytes that end a piece of text, which no phrase reaches across, and all bytes that part words.
ENDS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
SEPARATORS = ENDS | np.isin(np.arange(256), [ord(" "), ord("\t")])

#: Bits of the bitmap that tells tasks which phrases to count.
FILTER_BITS = 1 << 25
#: Bytes of text that a task works on at once.
PART_BYTES = 1 << 20
#: Different phrases that a task holds before it hands their counts on.
HELD_PHRASES = 1 << 18
#: Pairs whose scores set the first threshold, as a multiple of the wanted phrases, and how many times more each further step takes.
FIRST_STEP, FURTHER_STEP = 4, 8
#: Scores are millionths.
SCALE = 1_000_000

WORD, BEGINNING, ENDING = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _positions(role: np.uint64, *keys: np.ndarray) -> np.ndarray:
    """Where a phrase lies in the bitmap when it is wanted in this role."""
    h = np.full(len(keys[0]), role)
    for key in keys:
        h = mix(h * WORD ^ key.astype(np.uint64))
    return (h % np.uint64(FILTER_BITS)).astype(np.int64)


def _bitmap(wanted: DataFrame) -> np.ndarray:
    """The bitmap of all ``(role, a, b)`` rows; ``b`` is null for single words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            role, a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).fill_null(0).to_numpy()
            for each in np.unique(role).tolist():
                own = role == each
                bits[_positions(ROLES[each], a[own], b[own])] = True
        lanes = np.packbits(bits).view(np.int64)
        filled = np.flatnonzero(lanes)
        yield pa.record_batch([pa.array(filled), pa.array(lanes[filled])], names=["lane", "bits"])

    lanes = wanted.mapInArrow(run, "lane long, bits long").groupBy("lane").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[lanes.column("lane").to_numpy()] = lanes.column("bits").to_numpy()
    return out


ROLES = (WORD, BEGINNING, ENDING)


def _holds(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return bitmap.view(np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1


def _phrases(found: Words, keys: np.ndarray, length: int, bitmap: np.ndarray) -> pa.Table:
    """Counts of the phrases of ``length`` words that the bitmap asks for."""
    text = np.searchsorted(found.text_starts, found.starts, "right")
    piece = np.cumsum(ENDS[found.data], dtype=np.int64)[found.starts] + text
    begins = np.flatnonzero((piece[length - 1 :] == piece[: len(piece) - length + 1]) & (text[length - 1 :] == text[: len(text) - length + 1])) if len(text) >= length else np.zeros(0, np.int64)
    columns = [keys[begins + i] for i in range(length)]
    if length == 2:
        frequent = _holds(bitmap, _positions(WORD, keys, np.zeros(len(keys), np.int64)))
        asked = frequent[begins] & frequent[begins + 1]
    else:
        asked = _holds(bitmap, _positions(BEGINNING, *columns[:2])) | _holds(bitmap, _positions(ENDING, *columns[1:]))
    table = pa.table([pa.array(x[asked].view(np.int64)) for x in columns], names=list("abc"[:length]))
    return table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")]).rename_columns([*table.column_names, "n"])


def _single_words(found: Words, keys: np.ndarray, lang: np.ndarray) -> pa.Table:
    """Counts of all words, with their language and text."""
    distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
    sizes = (found.ends - found.starts)[first]
    ends = np.cumsum(sizes)
    raw = LOWER[found.data[np.repeat(found.starts[first] - ends + sizes, sizes) + np.arange(sizes.sum())]]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(raw)])
    return pa.table({"a": distinct.view(np.int64), "lang": pa.array(lang[first], pa.string()), "word": texts.cast(pa.binary()), "n": n})


def _count(docs: DataFrame, length: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """Occurrences of words (``a, lang, word, n``) or of the wanted phrases (``a, b[, c], n``) in ``lang, text`` rows."""
    names = ["a", "lang", "word"] if length == 1 else list("abc"[:length])
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def merged(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([("n", "sum")]).rename_columns([*names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for part in parts(batch, np.diff(text_bytes(batch.column("text"))[1]), PART_BYTES):
                found = words(part.column("text"), SEPARATORS)
                if not len(found.starts):
                    continue
                row = np.searchsorted(found.text_starts, found.starts, "right") - 1
                keys = mix(found.hashes ^ part.column("lang_key").to_numpy().view(np.uint64)[row])
                held.append(_single_words(found, keys, part.column("lang").to_numpy(zero_copy_only=False)[row]) if length == 1 else _phrases(found, keys, length, shared.value))
            if sum(map(len, held)) > 2 * HELD_PHRASES:
                held = [merged(held)]
                if len(held[0]) > HELD_PHRASES:
                    yield from held.pop().to_batches(1 << 16)
                    pa.default_memory_pool().release_unused()
        if held:
            yield from merged(held).to_batches(1 << 16)

    types = {"lang": "string", "word": "binary"}
    schema = ", ".join(f"{c} {types.get(c, 'long')}" for c in [*names, "n"])
    # Tasks have added up what they can; dealing the counts out first spares the JVM from holding them all once more.
    return docs.mapInArrow(run, schema).repartition(*names).groupBy(names).agg(F.sum("n").alias("n"))


def _millionths(n: str, *others: str) -> Column:
    """``floor(SCALE * n * n / (l * r))``, or ``floor(SCALE * n / l)`` for one other count; exact for counts below 10^15."""
    n_, others_ = f"CAST({n} AS DECIMAL(15,0))", [f"CAST({x} AS DECIMAL(15,0))" for x in others]
    return F.expr(f"({SCALE} * {' * '.join([n_] * len(others))}) DIV ({' * '.join(others_)})")


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with the counts and score of their worse cut, at equal scores the one after the first word."""
    left = pairs.select("lang", "a", "b", F.col("l").alias("first"), F.col("n").alias("start"))
    right = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("r").alias("last"), F.col("n").alias("rest"))
    cuts = [F.struct(_millionths("n", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, (l, r) in enumerate([("first", "rest"), ("start", "last")], 1)]
    return triples.join(left, ["a", "b"]).join(right, ["b", "c"]).select("lang", "a", "b", "c", "n", F.least(*cuts).alias("cut")).select("lang", "a", "b", "c", "n", "cut.l", "cut.r", "cut.score")


def _threshold(pairs: DataFrame, n: int) -> DataFrame:
    """Per language the ``n``-th best score of a pair, 0 if there are fewer."""
    best = pairs.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))).where(F.col("place") <= n)
    return best.groupBy("lang").agg(F.when(F.count("*") < n, 0).otherwise(F.min("score")).alias("least"))


def collocations(docs: DataFrame, wanted: int = 2000, min_count: int = 10, contained_percent: int = 50, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The best ``wanted`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (``A-Z``), cut into pieces at ``. , ; : ! ?`` and line ends, and those into words at spaces and tabs.  A
    phrase has two or three words of one piece and at least ``min_count`` occurrences ``a``, overlaps included.  Cut in two parts that occur
    ``l`` and ``r`` times it scores ``a^2 / (l r)`` in whole millionths; the worse cut counts.  A pair goes if a triple that contains it
    has at least ``contained_percent`` of its occurrences.  ``n`` is the number of all words of the language.  At equal scores the more
    frequent phrase comes first, then the lesser one by its UTF-8 bytes.

    A null language is ``und``, a null text is empty, and repeated rows count each.  Without a phrase that is frequent enough, as in an
    empty table, a language has no rows.  Texts of any length are counted whole.
    """
    lang = F.coalesce(F.col(lang_column), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_column).alias("text"))
    every_word = stage(_count(docs, 1), "word-counts")
    frequent = every_word.where(F.col("n") >= min_count)
    totals = every_word.groupBy("lang").agg(F.sum("n").alias("words"))

    bitmap = _bitmap(frequent.select(F.lit(0).alias("role"), "a", F.lit(None).cast("long").alias("b")))
    pairs = stage(_count(docs, 2, bitmap).where(F.col("n") >= min_count), "pair-counts")
    left, right = frequent.select("lang", "a", F.col("n").alias("l")), frequent.select(F.col("a").alias("b"), F.col("n").alias("r"))
    pairs = pairs.join(left, "a").join(right, "b").withColumns({"score": _millionths("n", "l", "r"), "bound": _millionths("n", "l")})
    pairs = stage(pairs.select("lang", "a", "b", "n", "l", "r", "score", "bound"), "pairs")

    settled, left_open, step = [], pairs, FIRST_STEP * wanted
    while not left_open.isEmpty():
        least = stage(_threshold(left_open, step), "thresholds")
        reached = left_open.join(F.broadcast(least), "lang")
        expanded = reached.where("bound >= least").select(F.lit(1).alias("role"), "a", "b")
        contested = reached.where("score >= least")
        bitmap = _bitmap(expanded.unionByName(contested.select(F.lit(2).alias("role"), "a", "b")).unionByName(contested.select(F.lit(1).alias("role"), "a", "b")))
        triples = stage(_count(docs, 3, bitmap).where(F.col("n") >= min_count), "triple-counts")

        inside = triples.select(F.inline(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "n"))))
        inside = inside.groupBy("a", "b").agg(F.max("n").alias("longer"))
        kept = contested.join(inside, ["a", "b"], "left").where(f"longer IS NULL OR 100 * longer < {contained_percent} * n")
        longer = _scored_triples(triples, left_open).join(F.broadcast(least), "lang").where("score >= least")
        columns = ["lang", "a", "b", "c", "n", "l", "r", "score"]
        found = kept.withColumn("c", F.lit(None).cast("long")).select(columns).unionByName(longer.select(columns))
        place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n")))
        found = stage(found.withColumn("place", place).where(F.col("place") <= wanted).drop("place"), "best-phrases")
        done = found.groupBy("lang").agg(F.count("*").alias("found")).join(least, "lang", "right").where(F.col("found").isNotNull() & (F.col("found") >= wanted) | (F.col("least") == 0)).select("lang")
        done = stage(done, "settled-languages")
        settled.append(found.join(F.broadcast(done), "lang", "left_semi"))
        left_open, step = left_open.join(F.broadcast(done), "lang", "left_anti"), step * FURTHER_STEP

    schema = "lang string, a long, b long, c long, n long, l long, r long, score long"
    best = docs.sparkSession.createDataFrame([], schema)
    for part in settled:
        best = best.unionByName(part)
    for key in "abc":
        best = best.join(frequent.select(F.col("a").alias(key), F.col("word").cast("string").alias(f"word_{key}")), key, "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "word_a", "word_b", "word_c")).join(totals, "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= wanted).select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
