"""Benchmark decontamination: find training texts that contain test items.

Test items form an inverted index with BM25 weights, scaled so that an item
scores 1 against its own text.  Every passage of every training text is a query.
Postings are cut into blocks that know their highest weight, so a query skips items
and blocks that cannot reach the threshold (block-max WAND; Ding and Suel, "Faster top-k
document retrieval using block-max indexes", 2011).  Most passages never get there: a passage that reaches the threshold has to hold
some of the item's rarer terms, which is checked for all passages at once.  What is retrieved is verified against the whole
text: it has to hold most word shingles of the item's question and of its answer, or of both taken together, as
one changed word can spoil most shingles of a short part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textops import NON_ALPHANUMERIC, Words, words

K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
#: Longer test items are indexed as several segments of at most so many words.
SEGMENT_WORDS = 64
#: Share of an item's weight, from its most common terms, that is not used to rule out passages.
COMMON_WEIGHT = 0.1
#: Postings that share one highest weight.
BLOCK_POSTINGS = 16
#: Bytes of test items that are indexed and sent to the executors at a time.
INDEX_BYTES = 8 << 20

MATCH_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
MATCH_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def shingle_hashes(hashes: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of all runs of ``n`` words."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    return np.unique(out)


@dataclass
class Item:
    """Word hashes of a test item."""

    item_id: int
    question: np.ndarray
    answer: np.ndarray


def overlap(part: np.ndarray, text: np.ndarray) -> float:
    """Share of the shingles of ``part`` that ``text`` holds; a part shorter than a shingle counts as one of its own length."""
    if not len(part):
        return 1.0
    n = min(SHINGLE_WORDS, len(part))
    return float(np.isin(shingle_hashes(part, n), shingle_hashes(text, n)).mean())


@dataclass
class Index:
    """Inverted index of item segments; ``terms`` is sorted and ``most`` has each term's highest weight.

    ``rare`` lists, by term from ``rare_starts`` on, the segments of which the term is not among the most common ones, and its
    weight there; ``common`` has the weight of each segment's terms that ``rare`` leaves out.
    """

    items: list[Item]
    owner: np.ndarray
    reach: int
    terms: np.ndarray
    most: np.ndarray
    postings: list[tuple[list[int], list[float], list[tuple[int, float]]]]
    rare_starts: np.ndarray
    rare: tuple[np.ndarray, np.ndarray]
    common: np.ndarray


def build_index(rows: list[dict]) -> Index:
    """Index items given as ``item_id``, ``question`` and ``answer`` texts."""
    items, owner, segments = [], [], []
    for row in rows:
        question, answer = (words(pa.array([row[c] or ""]), NON_ALPHANUMERIC).hashes for c in ("question", "answer"))
        whole = np.concatenate([question, answer])
        if len(whole):
            for at in range(0, len(whole), SEGMENT_WORDS):
                owner.append(len(items))
                segments.append(whole[at : at + SEGMENT_WORDS])
            items.append(Item(row["item_id"], question, answer))
    if not items:
        return Index([], np.zeros(0, int), SEGMENT_WORDS, np.zeros(0, np.uint64), np.zeros(0), [], np.zeros(1, int), (np.zeros(0, int), np.zeros(0)), np.zeros(0))
    lengths = np.array([len(x) for x in segments])
    found = [np.unique(x, return_counts=True) for x in segments]
    segment = np.repeat(np.arange(len(segments)), [len(t) for t, _ in found])
    term, count = (np.concatenate(x) for x in zip(*found))
    terms, where, spread = np.unique(term, return_inverse=True, return_counts=True)
    rarity = np.log(1 + (len(segments) - spread + 0.5) / (spread + 0.5))
    weight = rarity[where] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[segment] / lengths.mean()))
    weight /= np.bincount(segment, weight)[segment]
    order = np.argsort(where, kind="stable")
    most = np.zeros(len(terms))
    np.maximum.at(most, where, weight)
    postings = []
    for own in np.split(order, np.cumsum(spread)[:-1]):
        ids, weights = segment[own].tolist(), weight[own].tolist()
        blocks = [(ids[min(i + BLOCK_POSTINGS, len(ids)) - 1], max(weights[i : i + BLOCK_POSTINGS])) for i in range(0, len(ids), BLOCK_POSTINGS)]
        postings.append((ids, weights, blocks))
    # Each segment's most common terms, up to COMMON_WEIGHT of its weight.
    by_segment = np.lexsort((-spread[where], segment))
    total = np.cumsum(weight[by_segment])
    total -= np.repeat((total - weight[by_segment])[np.flatnonzero(np.diff(segment[by_segment], prepend=-1))], np.bincount(segment))
    left_out = np.zeros(len(weight), bool)
    left_out[by_segment] = total <= COMMON_WEIGHT
    kept = order[~left_out[order]]
    rare_starts = np.searchsorted(where[kept], np.arange(len(terms) + 1))
    common = np.bincount(segment, weight * left_out, len(segments))
    return Index(items, np.array(owner), min(SEGMENT_WORDS, int(lengths.max())), terms, most, postings, rare_starts, (segment[kept], weight[kept]), common)


def search(index: Index, query: list[int], threshold: float) -> dict[int, float]:
    """All segments that score ``threshold`` or more against the distinct terms of ``query``."""
    found: dict[int, float] = {}
    # A cursor: current segment, position, term.
    cursors = [[index.postings[t][0][0], 0, t] for t in query]
    while cursors:
        cursors.sort()
        bound, pivot = 0.0, None
        for i, (_, _, t) in enumerate(cursors):
            bound += index.most[t]
            if bound >= threshold:
                pivot = i
                break
        if pivot is None:
            break
        target = cursors[pivot][0]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == target:
            pivot += 1
        bound, following = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else 1 << 62
        for _, position, t in cursors[: pivot + 1]:
            blocks = index.postings[t][2]
            k = position // BLOCK_POSTINGS
            while k < len(blocks) and blocks[k][0] < target:
                k += 1
            if k < len(blocks):
                bound += blocks[k][1]
                following = min(following, blocks[k][0] + 1)
        if bound < threshold:
            target = max(following, target + 1)  # no segment of these blocks can reach the threshold
        else:
            score = 0.0
            for cursor in cursors[: pivot + 1]:
                _advance(index, cursor, target)
                if cursor[0] == target:
                    score += index.postings[cursor[2]][1][cursor[1]]
            if score >= threshold:
                found[target] = score
            target += 1
        for cursor in cursors[: pivot + 1]:
            _advance(index, cursor, target)
        cursors = [x for x in cursors if x[0] < 1 << 62]
    return found


def _advance(index: Index, cursor: list[int], target: int) -> None:
    """Move a cursor to its first segment from ``target`` on, block by block."""
    ids, _, blocks = index.postings[cursor[2]]
    position = cursor[1]
    k = position // BLOCK_POSTINGS
    while k < len(blocks) and blocks[k][0] < target:
        k += 1
        position = k * BLOCK_POSTINGS
    while position < len(ids) and ids[position] < target:
        position += 1
    cursor[0], cursor[1] = (ids[position], position) if position < len(ids) else (1 << 62, position)


def _passages(found: Words, index: Index, threshold: float) -> Iterator[tuple[int, list[int]]]:
    """Texts and distinct terms of the passages that may reach the threshold.

    Passages overlap by half, and each half is as long as the longest segment, so every segment lies whole in one.
    """
    where = np.minimum(np.searchsorted(index.terms, found.hashes), len(index.terms) - 1)
    at = np.flatnonzero(index.terms[where] == found.hashes)
    if not len(at):
        return
    term = where[at]
    text = np.searchsorted(found.offsets, at, side="right") - 1
    half = at - (at - found.offsets[text]) % index.reach  # where the word's half passage begins
    begins = np.flatnonzero(np.diff(half, prepend=-1))
    ends = np.append(begins[1:], len(at))
    number = np.repeat(np.arange(len(begins)), ends - begins)
    follows = np.append(False, (np.diff(half[begins]) == index.reach) & (np.diff(text[begins]) == 0))
    # Each passage has the words of its own half and of the next one.
    also = np.flatnonzero(follows[number])
    passage, held = np.concatenate([number, number[also] - 1]), np.concatenate([term, term[also]])
    some = index.rare_starts[held + 1] > index.rare_starts[held]
    distinct = np.sort(passage[some] * len(index.terms) + held[some])
    distinct = distinct[np.diff(distinct, prepend=-1) > 0]
    passage, held = np.divmod(distinct, len(index.terms))
    counts = index.rare_starts[held + 1] - index.rare_starts[held]
    place = np.repeat(index.rare_starts[held] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    segment, weight = (x[place] for x in index.rare)
    pairs, pair = np.unique(np.repeat(passage, counts) * len(index.common) + segment, return_inverse=True)
    possible = np.bincount(pair, weight, len(pairs)) + index.common[pairs % len(index.common)] >= threshold
    last = ends.copy()
    last[:-1][follows[1:]] = ends[1:][follows[1:]]
    for i in np.unique(pairs[possible] // len(index.common)):
        yield int(text[begins[i]]), np.unique(term[begins[i] : last[i]]).tolist()


def matches(texts: pa.Array, index: Index, threshold: float, least_overlap: float) -> Iterator[tuple[int, Item, float, float, float]]:
    """``(text, item, score, question overlap, answer overlap)`` of every verified match."""
    if not index.items or not len(texts):
        return
    found = words(texts, NON_ALPHANUMERIC)
    retrieved: dict[int, dict[int, float]] = {}
    for text, terms in _passages(found, index, threshold):
        for segment, score in search(index, terms, threshold).items():
            best = retrieved.setdefault(text, {})
            owner = int(index.owner[segment])
            best[owner] = max(score, best.get(owner, 0.0))
    for text, best in retrieved.items():
        whole = found.hashes[found.offsets[text] : found.offsets[text + 1]]
        for owner, score in best.items():
            item = index.items[owner]
            question, answer = overlap(item.question, whole), overlap(item.answer, whole)
            if min(question, answer) >= least_overlap or overlap(np.concatenate([item.question, item.answer]), whole) >= least_overlap:
                yield text, item, score, question, answer


def split_items(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(item_id, question, answer)`` of items given as one text: the last sentence is the answer if it has a shingle's words and others precede it."""
    text = F.col(text_column)
    # Read from the end, and never going back, so that sentences of any length are split in one run.
    ending = r"^\s*+[.!?]?+[^\s.!?]++(?:\s++[^\s.!?]++){%d}[^.!?\n]*+(?=[.!?\n])" % (SHINGLE_WORDS - 1)
    last = F.regexp_replace(F.reverse(F.regexp_extract(F.reverse(text), ending, 0)), r"^\s+", "")
    answer = F.when(F.length(last) < F.length(text), last).otherwise("")
    question = F.substring(text, F.lit(1), F.length(text) - F.length(answer))
    return items.select(F.col(id_column).cast("long").alias("item_id"), question.alias("question"), answer.alias("answer"))


def _indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes over all items, one bounded part at a time."""
    total = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    parts = int(total // INDEX_BYTES) + 1
    for part in range(parts):
        yield build_index([x.asDict() for x in items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part).collect()])


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, least_overlap: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text and test item it contains: ``(doc_id, item_id, score, question_overlap, answer_overlap)``.

    ``items`` has ``(item_id, question, answer)``.  ``threshold`` is the share of an item segment's BM25 weight that a
    passage has to hold, ``least_overlap`` the share of shingles that the text has to hold: of question and answer each, or of the item as a whole.

    Null and empty texts match nothing, nor do items without words.  Items with equal texts all match.
    Repeated rows give repeated matches.  An empty table on either side gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long"), F.col(text_column))

    def matcher(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    piece = batch.slice(at, 512)
                    rows = [(piece.column(0)[text].as_py(), item.item_id, *numbers) for text, item, *numbers in matches(piece.column(1), index.value, threshold, least_overlap)]
                    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], field.type) for i, field in enumerate(MATCH_ARROW)], schema=MATCH_ARROW)

        return run

    parts = [docs.mapInArrow(matcher(docs.sparkSession.sparkContext.broadcast(index)), MATCH_SCHEMA) for index in _indexes(items)]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, least_overlap: float = 0.8, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a test item, by the same rules; all columns stay as they are."""
    position = docs.columns.index(text_column)

    def matcher(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    piece = batch.slice(at, 512)
                    clean = np.ones(piece.num_rows, bool)
                    clean[[x[0] for x in matches(piece.column(position), index.value, threshold, least_overlap)]] = False
                    yield piece.filter(pa.array(clean))

        return run

    for index in _indexes(items):
        docs = docs.mapInArrow(matcher(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs
