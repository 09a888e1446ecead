"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut where the tokenizer's split pattern cuts them, but without running
the pattern.  Every character becomes one of a few symbols, each symbol is a
transition function of a small automaton, and a scan composes these functions,
which is associative, over millions of characters at a time.  The pieces are
counted once each per batch; pairs are merged for pieces that are not in the cache.
Every token keeps the byte where it starts, which decoding uses.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tessera.llm.textops import parts, text_bytes

#: The split pattern that the automaton below follows.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merged pieces that a process remembers; longer pieces are merged anew, one by one.
CACHED_PIECES, CACHED_PIECE_BYTES = 1 << 18, 64
#: The rank of pairs that do not join.
NEVER = np.iinfo(np.int32).max

# ---------------------------------------------------------------- where pieces begin

# Classes of characters, and the symbols that the automaton reads.
LETTER, NUMBER, OTHER, SPACE, WHITE = range(5)
# White space before more of it or the end (RUN), a space or another white character before anything else (JOIN, ALONE),
# an apostrophe that a contraction of two or three characters follows (SHORT, LONG).
RUN, JOIN, ALONE, SHORT, LONG = 3, 4, 5, 6, 7
SYMBOLS = 8
# What is open after a character: nothing, a space, a run of one class, white space, a contraction with 1 or 2 letters to come.
CLOSED, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece begins with it."""
    if state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if symbol in (JOIN, ALONE):
        return (AFTER_SPACE if symbol == JOIN else CLOSED), True
    if symbol == RUN:
        return IN_WHITE, state != IN_WHITE
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    joined = state in (run, AFTER_SPACE)
    if symbol in (SHORT, LONG) and not joined:
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    return run, not joined


def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition: the function of each symbol, all compositions, results from ``CLOSED``, and piece starts.

    Symbols from ``SYMBOLS`` on are the same ones at the beginning of a text, where no state is left.
    """
    states = range(8)
    steps = [[_step(s, x) for s in states] for x in range(SYMBOLS)]
    steps += [[(steps[x][CLOSED][0], True)] * 8 for x in range(SYMBOLS)]
    functions = [tuple(states)]
    known = {functions[0]: 0}

    def number(f: tuple[int, ...]) -> int:
        if f not in known:
            known[f] = len(functions)
            functions.append(f)
        return known[f]

    of_symbol = np.array([number(tuple(s for s, _ in own)) for own in steps], np.uint16)
    done = 0
    while done < len(functions):
        for x in of_symbol:
            number(tuple(functions[x][s] for s in functions[done]))
        done += 1
    compose = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return of_symbol, compose, np.array([f[CLOSED] for f in functions], np.uint8), np.array([[b for _, b in own] for own in steps])


FUNCTION, COMPOSE, REACHED, BEGINS = _automaton()


def scan(functions: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each place; rows of a square grid are composed side by side, then their totals."""
    if len(functions) < 2:
        return functions
    width = int(len(functions) ** 0.5) + 1
    grid = np.zeros(-(-len(functions) // width) * width, np.uint16)
    grid[: len(functions)] = functions
    grid = grid.reshape(-1, width).T.copy()
    for i in range(1, width):
        grid[i] = COMPOSE[grid[i - 1], grid[i]]
    if grid.shape[1] > 1:
        grid[:, 1:] = COMPOSE[scan(grid[-1])[:-1], grid[:, 1:]]
    return grid.T.ravel()[: len(functions)]


def class_runs() -> list[tuple[int, int]]:
    """``(first character, class)`` of each run of characters of one class, as the tokenizer library has them.

    The library skips what a pattern does not match, so all characters encoded byte by byte with a pattern for one class give that class.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for pattern, number in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        probe = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        table[np.frombuffer(bytes(probe.encode_ordinary(everything)).decode().encode("utf-32-le"), np.uint32)] = number
    table[ord(" ")] = SPACE
    starts = np.flatnonzero(np.diff(table, prepend=255))
    return list(zip(starts.tolist(), table[starts].tolist()))


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of valid UTF-8 and the byte where each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    for size, least, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        longer = np.flatnonzero((data[at] >= least) & (data[at] < 0x100 - (0x80 >> size)))
        value = points[longer] & mask
        for i in range(1, size):
            value = value << 6 | data[at[longer] + i] & 0x3F
        points[longer] = value
    return points, at


def piece_starts(data: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The bytes where pieces begin in texts that lie one behind the other."""
    points, at = characters(data)
    if not len(points):
        return at
    first = np.searchsorted(at, text_starts[:-1][np.diff(text_starts) > 0])
    last = np.append(first[1:], len(points)) - 1
    symbols = classes[points]
    white = symbols >= SPACE
    before_white = np.append(white[1:], True)
    before_white[last] = True
    symbols[white] = np.where(before_white, RUN, np.where(symbols == SPACE, JOIN, ALONE))[white]
    marks = np.flatnonzero(points == ord("'"))
    left = last[np.searchsorted(last, marks)] - marks
    padded = np.append(points, [0, 0])
    one, two = padded[marks + 1], padded[marks + 2]
    symbols[marks[(left >= 1) & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    ends_long = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[marks[(left >= 2) & ends_long]] = LONG
    symbols[first] += SYMBOLS
    before = np.append(CLOSED, REACHED[scan(FUNCTION[symbols])[:-1]])
    return at[BEGINS[symbols, before]]


# ---------------------------------------------------------------- merging


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece: the neighbours with the lowest rank are joined first, from the left."""
    if piece in ranks:
        return [ranks[piece]]
    following = list(range(1, len(piece) + 1))  # where the part that begins here ends
    before = list(range(-1, len(piece) - 1))
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, i, end = heappop(pairs)
        middle = following[i]
        if not middle or middle == len(piece) or following[middle] != end:
            continue  # one of the two parts has changed since
        following[i], following[middle] = end, 0
        if end < len(piece):
            before[end] = i
            joined = ranks.get(piece[i : following[end]])
            if joined is not None:
                heappush(pairs, (joined, i, following[end]))
        if before[i] >= 0:
            joined = ranks.get(piece[before[i] : end])
            if joined is not None:
                heappush(pairs, (joined, before[i], end))
    found, i = [], 0
    while i < len(piece):
        found.append(ranks[piece[i : following[i]]])
        i = following[i]
    return found


class Pairs:
    """Which two neighbouring tokens join, and into which."""

    def __init__(self, ranks: dict[bytes, int]):
        joined = [(ranks[t[:i]], ranks[t[i:]], n) for t, n in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, into = np.array(joined, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self.keys, self.into = (left << 32 | right)[order], into[order].astype(np.int32)
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins into, ``NEVER`` for none."""
        if not len(self.keys):
            return np.full(left.shape, NEVER, np.int32)
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.into[at], NEVER)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """What ``merge`` gives for each of many pieces of one size, as 32-bit integers; every round makes one join in each piece."""
        found = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        tokens = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)]
        ranks = self.joined(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            into = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NEVER, np.int32)
            done = into == NEVER
            ids, size = tokens[done].tobytes(), 4 * tokens.shape[1]
            for i, row in enumerate(rows[done].tolist()):
                found[row] = ids[i * size : i * size + size]
            rows, tokens, ranks, best, into = (x[~done] for x in (rows, tokens, ranks, best, into))
            every, place = np.arange(len(rows)), np.arange(tokens.shape[1] - 1)
            tokens = np.where(place <= best[:, None], tokens[:, :-1], tokens[:, 1:])
            tokens[every, best] = into
            ranks = np.where(place[:-1] < best[:, None], ranks[:, :-1], ranks[:, 1:])
            for at in (best - 1, best):
                inside = (at >= 0) & (at < ranks.shape[1])
                row, at = every[inside], at[inside]
                ranks[row, at] = self.joined(tokens[row, at], tokens[row, at + 1])
        return found


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need of a tokenizer: its file of ranks and the classes of characters."""

    ranks_file: bytes
    runs: tuple[tuple[int, int], ...]


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a file of ranks, one base64 token and its id per line."""
    with open(path, "rb") as file:
        return Vocabulary(file.read(), tuple(class_runs()))


class Coder:
    """Encodes and decodes Arrow columns with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        lines = (line.split() for line in vocabulary.ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(number) for token, number in lines}
        starts, numbers = zip(*vocabulary.runs)
        self.classes = np.repeat(np.array(numbers, np.uint8), np.diff([*starts, 0x110000]))
        tokens = dict(zip(self.ranks.values(), self.ranks))
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(self.sizes))), np.uint8)
        self.pairs = Pairs(self.ranks)
        self.cache: dict[bytes, bytes] = {}

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of different pieces as 32-bit integers, from the cache where it has them."""
        found = [self.cache.get(x) for x in pieces]
        by_size: dict[int, list[int]] = {}
        for i, ids in enumerate(found):
            if ids is None:
                by_size.setdefault(len(pieces[i]), []).append(i)
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        for size, rows in by_size.items():
            own = [pieces[i] for i in rows]
            ids = self.pairs.merge_all(own) if size <= CACHED_PIECE_BYTES and len(own) > size else [np.array(merge(x, self.ranks), np.int32).tobytes() for x in own]
            if size <= CACHED_PIECE_BYTES:
                self.cache.update(zip(own, ids))
            for i, x in zip(rows, ids):
                found[i] = x
        return found

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of each text's tokens, and the byte of the text where each token starts."""
        data, text_starts = text_bytes(texts)
        starts = piece_starts(data, text_starts, self.classes)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        merged = self.merged(distinct.dictionary.to_pylist())
        ids = ragged(np.frombuffer(b"".join(merged), np.int32), np.fromiter(map(len, merged), np.int64) // 4, distinct.indices.to_numpy())
        sizes = self.sizes[ids]
        token_starts = np.cumsum(sizes) - sizes
        bounds = np.searchsorted(token_starts, text_starts)
        token_starts -= np.repeat(text_starts[:-1], np.diff(bounds))
        bounds = pa.array(bounds, pa.int32())
        return pa.ListArray.from_arrays(bounds, pa.array(ids)), pa.ListArray.from_arrays(bounds, pa.array(token_starts, pa.int32()))

    def decode(self, ids: pa.ListArray, token_starts: pa.ListArray) -> pa.Array:
        """The bytes of each text, every token's put where the token starts."""
        numbers, bounds = ids.flatten().to_numpy(), list_bounds(ids)
        if len(numbers) and not (numbers.min() >= 0 and numbers.max() < len(self.sizes) and self.sizes[numbers].all()):
            raise ValueError("an id is not in the vocabulary")
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))[bounds]
        starts = token_starts.flatten().to_numpy() + np.repeat(ends[:-1], np.diff(bounds))
        source = np.repeat(self.firsts[numbers] - starts, sizes) + np.arange(sizes.sum())
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self.bytes[source])])


def ragged(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows of different sizes, which lie one behind the other in ``values``, in the order of ``rows``."""
    wanted = sizes[rows]
    ends = np.cumsum(wanted)
    return values[np.repeat((np.cumsum(sizes) - sizes)[rows] - ends + wanted, wanted) + np.arange(wanted.sum())]


def list_bounds(column: pa.ListArray) -> np.ndarray:
    """Where each list begins and ends among the flattened values; a null list is empty."""
    return np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)


@lru_cache(maxsize=2)
def coder_of(vocabulary: Vocabulary) -> Coder:
    """One coder, and one cache, per process and vocabulary."""
    return Coder(vocabulary)


def valid_utf8(texts: pa.Array) -> pa.Array:
    """``texts`` with every invalid byte sequence replaced by U+FFFD."""
    try:
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        return pa.array([x.as_buffer().to_pybytes().decode("utf-8", "replace") if x.is_valid else None for x in texts.cast(pa.large_binary())], pa.string())


def _without(df: DataFrame, *names: str) -> list[str]:
    return [c for c in df.columns if c.lower() not in names]


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_starts`` (the byte where each token starts) in place of the text.

    ``ranks_path`` is a file of ranks that the driver can read; tasks get its contents.  A null or empty text has no tokens, and
    text that looks like a special token is ordinary text.  Invalid UTF-8 counts as U+FFFD.  Columns that already have one of
    the new names are replaced, all others and repeated rows stay.  An empty table gives no rows.  A text of any length is encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(ranks_path))
    kept = _without(docs, "token_ids", "token_starts", text_column.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(shared.value)
        for batch in batches:
            sizes = np.diff(text_bytes(batch.column(len(kept)))[1])
            for part in parts(batch, sizes):
                *columns, texts = part.columns
                yield pa.record_batch([*columns, *coder.encode(valid_utf8(texts))], names=[*kept, "token_ids", "token_starts"])

    source = docs.select(*(f"`{c}`" for c in kept), f"`{text_column}`")
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return source.mapInArrow(run, f"{schema}, token_ids array<int>, token_starts array<int>".lstrip(", "))


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the UTF-8 bytes of each text; null ids give no bytes, an unknown id fails."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(ranks_path))
    kept = _without(encoded, "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(shared.value)
        for batch in batches:
            for part in parts(batch, 4 * np.diff(list_bounds(batch.column("token_ids")))):
                decoded = coder.decode(part.column("token_ids"), part.column("token_starts"))
                yield pa.record_batch([*part.columns, decoded.cast(pa.binary())], names=[*kept, "decoded"])

    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept)
    return encoded.select(*(f"`{c}`" for c in kept)).mapInArrow(run, f"{schema}, decoded binary")


def packed(ids: pa.Array) -> pa.Array:
    """Each list of ids as little-endian unsigned 32-bit integers."""
    values = ids.flatten().to_numpy().astype("<u4")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(4 * list_bounds(ids)), pa.py_buffer(values)]).cast(pa.binary())
