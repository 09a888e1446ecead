"""Bigram language model by deleted interpolation.

The probability of a word after another mixes the maximum-likelihood estimate
``c(v w) / c(v)`` with a smoothed unigram estimate.  The mixture weight depends
on how often the context ``v`` was seen, in powers of two, and is learned by
expectation-maximisation on counts of documents that the estimates leave out.

Texts are encoded once into blocks of about a million words and written to the
shared folder.  Each block asks for every distinct word and word pair once, so
a pair that fills a third of the corpus costs one entry per block.  Counting
shards add up what the blocks ask for and send the totals back in the order asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stage
from tessera.llm.textops import mix, words

TRAIN, TUNE, HELD_OUT = 0, 1, 2

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 4 << 20

#: Stands for the end of a text, and for the context of its first word.
END_HASH = np.uint64(0xE0D0_E0D0_E0D0_E0D1)

#: Log ratios of the two estimates are counted in steps of 1/16 from -32 to 32; the first cell is a ratio of zero.
RATIO_STEP, RATIO_REACH, CONTEXTS = 16, 32, 48
RATIO_CELLS = 2 * RATIO_STEP * RATIO_REACH + 1

BLOCK_SCHEMA = "block long, tuning boolean, n_train long, n_tokens long, ids array<long>, parts array<tinyint>, lengths array<int>, vocabulary binary, codes binary"
REQUEST_SCHEMA = "shard int, block long, tuning boolean, pairs boolean, keys binary, counts binary"
REPLY_SCHEMA = "block long, shard int, pairs boolean, train binary, total binary, train_words long, all_words long"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


#: Bytes of a number that counts within one block, and of one that counts over all texts.
IN_BLOCK, OVERALL = 4, 8


def _pack(numbers: np.ndarray, width: int = IN_BLOCK) -> bytes:
    """Small non-negative numbers as integers of ``width`` bytes, all lowest bytes first, which compresses far better."""
    return numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _unpack(raw: bytes, width: int = IN_BLOCK) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of encoded texts; tuning texts get blocks of their own."""
    made = 0
    open_blocks: dict[bool, list[tuple]] = {True: [], False: []}

    def close(tuning: bool) -> pa.RecordBatch:
        nonlocal made
        ids, parts, lengths, hashes = (np.concatenate(x) for x in zip(*open_blocks[tuning]))
        open_blocks[tuning] = []
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        made += 1
        return pa.RecordBatch.from_pylist([{
            "block": (TaskContext.get().partitionId() << 32) + made, "tuning": tuning, "n_train": int(lengths[parts != HELD_OUT].sum()), "n_tokens": len(hashes),
            "ids": [None if x == _NO_ID else x for x in ids.tolist()], "parts": parts, "lengths": lengths, "vocabulary": vocabulary.tobytes(), "codes": _pack(codes),
        }], schema=_BLOCK_ARROW)

    for batch in batches:
        # A slice holds at most so many texts; one very long text still makes one block.
        for at in range(0, batch.num_rows, 512):
            piece = batch.slice(at, 512)
            found = words(piece.column(1))
            lengths = np.diff(found.offsets) + 1
            hashes = np.insert(found.hashes, found.offsets[1:], END_HASH)
            ids, parts = piece.column(0).fill_null(_NO_ID).to_numpy(), piece.column(2).to_numpy().astype(np.int8)
            for tuning in (False, True):
                if (own := (parts == TUNE) == tuning).any():
                    open_blocks[tuning].append((ids[own], parts[own], lengths[own].astype(np.int32), hashes[np.repeat(own, lengths)]))
                    if sum(len(x[3]) for x in open_blocks[tuning]) >= BLOCK_TOKENS:
                        yield close(tuning)
    for tuning in (False, True):
        if open_blocks[tuning]:
            yield close(tuning)


_NO_ID = -(1 << 63)
_BLOCK_ARROW = pa.schema([
    ("block", pa.int64()), ("tuning", pa.bool_()), ("n_train", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())),
    ("parts", pa.list_(pa.int8())), ("lengths", pa.list_(pa.int32())), ("vocabulary", pa.binary()), ("codes", pa.binary()),
])


class _Block:
    """One encoded block: its documents, the word of every token, and its distinct word pairs."""

    def __init__(self, row: dict):
        self.ids, self.parts, self.lengths = row["ids"], np.array(row["parts"], np.int8), np.array(row["lengths"], np.int64)
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.codes = _unpack(row["codes"]).astype(np.int32)
        self.ends = np.cumsum(self.lengths)
        end_code = np.searchsorted(self.vocabulary, END_HASH)
        self.contexts = np.empty_like(self.codes)
        self.contexts[1:], self.contexts[0] = self.codes[:-1], end_code  # each text ends with END, the next one's first context
        self.counted = np.repeat(self.parts != HELD_OUT, self.lengths)
        self.pairs, self.pair_of = np.unique(self.contexts.astype(np.int64) * len(self.vocabulary) + self.codes, return_inverse=True)

    def keys(self, pairs: bool) -> np.ndarray:
        if not pairs:
            return self.vocabulary
        first, second = np.divmod(self.pairs, len(self.vocabulary))
        return mix(self.vocabulary[first] * np.uint64(0x9FB21C651E98DF25) + self.vocabulary[second])

    def counts(self, pairs: bool) -> np.ndarray:
        where = self.pair_of if pairs else self.codes
        return np.bincount(where[self.counted], minlength=len(self.pairs if pairs else self.vocabulary)).astype(np.uint32)


def _dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the keys of each shard together, and where each shard begins."""
    shard = (keys % np.uint64(shards)).astype(np.int32)
    return np.argsort(shard, kind="stable"), np.searchsorted(np.sort(shard), np.arange(shards + 1))


def _requests(shards: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                block = _Block(row)
                for pairs in (False, True):
                    keys, counts = block.keys(pairs), block.counts(pairs)
                    order, begins = _dealt(keys, shards)
                    keys, counts = keys[order], counts[order]
                    asked = np.flatnonzero(np.diff(begins))
                    parts = [slice(begins[x], begins[x + 1]) for x in asked]
                    yield pa.record_batch([
                        pa.array(asked.astype(np.int32)), *(pa.array([x] * len(asked)) for x in (row["block"], row["tuning"], pairs)),
                        pa.array([keys[x].tobytes() for x in parts], pa.binary()), pa.array([_pack(counts[x]) for x in parts], pa.binary()),
                    ], names=["shard", "block", "tuning", "pairs", "keys", "counts"])

    return ask


def _add_up(asked: pa.Table) -> pa.Table:
    """Totals of one shard's keys, for every block in the order in which it asked; tuning blocks also get those without tuning texts."""
    block, shard, tuning, pairs = (asked.column(c).to_numpy() for c in ("block", "shard", "tuning", "pairs"))
    keys = [np.frombuffer(x, np.uint64) for x in asked.column("keys").to_pylist()]
    counts = [_unpack(x) for x in asked.column("counts").to_pylist()]
    rows = []
    for kind in (False, True):
        own = np.flatnonzero(pairs == kind)
        if not len(own):
            continue
        lengths = [len(keys[i]) for i in own]
        distinct, index = np.unique(np.concatenate([keys[i] for i in own]), return_inverse=True)
        number, tune = np.concatenate([counts[i] for i in own]), np.repeat(tuning[own], lengths)
        total, train = np.bincount(index, number, len(distinct)), np.bincount(index[~tune], number[~tune], len(distinct))
        seen = (0, 0) if kind else (int((train > 0).sum()), int((total > 0).sum()))
        at = np.cumsum([0, *lengths])
        for n, i in enumerate(own):
            part = index[at[n] : at[n + 1]]
            rows.append({"block": block[i], "shard": shard[i], "pairs": kind, "train": _pack(train[part], OVERALL) if tuning[i] else None, "total": _pack(total[part], OVERALL), "train_words": seen[0] if n == 0 else 0, "all_words": seen[1] if n == 0 else 0})
    return pa.Table.from_pylist(rows, schema=pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("pairs", pa.bool_()), ("train", pa.binary()), ("total", pa.binary()), ("train_words", pa.int64()), ("all_words", pa.int64())]))


def _answered(block: _Block, replies: pa.Table, pairs: bool, shards: int, counts: str) -> np.ndarray:
    """Counts for the block's words or pairs, in the block's own order."""
    rows = replies.filter(replies.column("pairs") if pairs else pa.compute.invert(replies.column("pairs"))).sort_by("shard")
    found = np.concatenate([_unpack(x, OVERALL) for x in rows.column(counts).to_pylist()])
    out = np.empty(len(found), np.int64)
    out[_dealt(block.keys(pairs), shards)[0]] = found
    return out


def _estimates(block: _Block, replies: pa.Table, shards: int, counts: str, tokens: int, distinct: int):
    """Of every token: its count, its smoothed unigram probability, its context's bucket and the ratio of the pair estimate to it."""
    single, double = (_answered(block, replies, x, shards, counts) for x in (False, True))
    count, context = single[block.codes], single[block.contexts]
    base = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
    ratio = double[block.pair_of] / np.maximum(context, 1) / base
    return count, base, np.minimum(np.frexp(context)[1], CONTEXTS - 1), ratio


def _tuning_histogram(shards: int, tokens: int, distinct: int):
    """How often each ratio of the two estimates occurs by context bucket: all that expectation-maximisation needs."""

    def run(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        cells = np.zeros(CONTEXTS * RATIO_CELLS, np.int64)
        for row in blocks.to_pylist():
            _, _, bucket, ratio = _estimates(_Block(row), replies, shards, "train", tokens, distinct)
            with np.errstate(divide="ignore"):
                cell = np.clip(np.rint((np.log(ratio) + RATIO_REACH) * RATIO_STEP), 0, RATIO_CELLS - 1).astype(np.int64)
            cells += np.bincount(bucket * RATIO_CELLS + cell, minlength=len(cells))
        used = np.flatnonzero(cells)
        return pa.table({"cell": used, "n": cells[used]})

    return run


def learn_weights(cells: np.ndarray, n: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Mixture weight of the pair estimate per context bucket, by expectation-maximisation; a bucket without counts takes its lower neighbour's."""
    bucket, cell = np.divmod(cells, RATIO_CELLS)
    ratio = np.where(cell == 0, 0.0, np.exp(cell / RATIO_STEP - RATIO_REACH))
    total = np.bincount(bucket, n, CONTEXTS)
    weight = np.full(CONTEXTS, 0.5)
    for _ in range(rounds):
        share = weight[bucket] * ratio
        following = np.bincount(bucket, n * share / (share + 1 - weight[bucket]), CONTEXTS) / np.maximum(total, 1)
        done = np.abs(following - weight).max() < 1e-9
        weight = np.clip(following, 0, 1 - 1e-6)
        if done:
            break
    weight[0] = 0.0  # a context never seen has no pair estimate
    for k in range(1, CONTEXTS):
        if not total[k]:
            weight[k] = weight[k - 1]
    return weight


def _scores(shards: int, tokens: int, distinct: int, weights: np.ndarray):
    def run(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        for row in blocks.to_pylist():
            block = _Block(row)
            count, base, bucket, ratio = _estimates(block, replies, shards, "total", tokens, distinct)
            weight = weights[bucket]
            begins = block.ends - block.lengths
            add = lambda x: np.add.reduceat(x, begins)
            low = np.log10(base)
            out.append(pa.table({
                "doc_id": pa.array(block.ids, pa.int64()), "held_out": block.parts == HELD_OUT, "n_tokens": block.lengths, "n_known": add((count > 0).astype(np.int64)),
                "train_tokens": np.full(len(begins), tokens), "base_score": add(low), "score": add(low + np.log10(weight * ratio + 1 - weight)),
            }))
        return pa.concat_tables(out) if out else _NO_SCORES

    return run


_NO_SCORES = pa.table({"doc_id": pa.array([], pa.int64()), "held_out": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()), "train_tokens": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})


def score_texts(docs: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the texts that ``part`` assigns to it.

    ``part`` is ``TRAIN`` (counted), ``TUNE`` (counted, and used to learn the
    mixture weights) or ``HELD_OUT`` (only scored).  Words are runs without ASCII
    white space, ``A-Z`` lower-cased; each text ends with one end token.

    A null text counts as empty and scores its end token.  A null id stays null;
    repeated rows count and score each on its own; an empty table gives no rows.
    Without tuning texts the model is the unigram estimate.
    """
    encoded = docs.select(F.col(id_column).cast("long"), F.col(text_column), part.cast("int")).mapInArrow(_encode, BLOCK_SCHEMA)
    blocks = stage(encoded, "lm-blocks")
    train, tuned, tokens = blocks.agg(F.sum(F.when(~F.col("tuning"), F.col("n_train"))), F.sum(F.when(F.col("tuning"), F.col("n_train"))), F.sum("n_tokens")).first()
    train, tuned, shards = train or 0, tuned or 0, -(-(tokens or 1) // SHARD_TOKENS)
    asked = blocks.mapInArrow(_requests(shards), REQUEST_SCHEMA)
    replies = stage(asked.repartition(shards, "shard").groupBy("shard").applyInArrow(_add_up, REPLY_SCHEMA), "lm-counts")
    del asked
    train_words, all_words = (x or 0 for x in replies.agg(F.sum("train_words"), F.sum("all_words")).first())
    weights = np.zeros(CONTEXTS)
    if train and tuned:
        tuning = blocks.where("tuning")
        own = replies.join(F.broadcast(tuning.select("block")), "block", "left_semi") if tuning.count() <= 100_000 else replies.join(tuning.select("block"), "block", "left_semi")
        cells = tuning.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(_tuning_histogram(shards, train, train_words), "cell long, n long")
        found = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        weights = learn_weights(found["cell"].to_numpy(), found["n"].to_numpy())
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_scores(shards, train + tuned, all_words, weights), SCORE_SCHEMA)
