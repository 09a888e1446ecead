"""Words of whole Arrow columns at once, as NumPy arrays.

Texts are UTF-8 bytes with ``A-Z`` lower-cased.  A word is a run of bytes that
are no separators.  Words get 64-bit hashes from prefix sums of a polynomial
over random byte values, so cost per byte does not depend on word lengths.
Long columns are worked through in pieces of a few megabytes, cut at a separator.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Separators: ASCII white space (0x20 and 0x09 to 0x0D).
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Separators: everything in ASCII but letters and digits.
NON_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward, inverse = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    forward[0] = inverse[0] = 1
    return np.cumprod(forward, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column (null: empty) and the offsets of its texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a column: byte spans, hashes, hashes of leading bytes by length, and where each text's words begin."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    prefixes: dict[int, np.ndarray]
    offsets: np.ndarray


def words(column: pa.Array, separators: np.ndarray = SPACES, prefixes: tuple[int, ...] = ()) -> Words:
    """Split every text of ``column``; ``prefixes`` asks for hashes of so many leading bytes of each word."""
    data, text_starts = text_bytes(column)
    parts: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(data):
        end = _cut(data, text_starts, separators, at)
        parts.append(_piece(data[at:end], at, text_starts, separators, prefixes))
        at = end
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * (1 + len(prefixes))
    starts, ends, hashes, *heads = columns
    return Words(data, text_starts, starts, ends, hashes, dict(zip(prefixes, heads)), np.searchsorted(starts, text_starts))


def _cut(data: np.ndarray, text_starts: np.ndarray, separators: np.ndarray, at: int) -> int:
    """The end of the piece that begins at ``at``: the first separator or start of a text after ``PIECE_BYTES``."""
    least = at + PIECE_BYTES
    if least >= len(data):
        return len(data)
    following = text_starts[np.searchsorted(text_starts, least)]
    for begin in range(least, int(following), PIECE_BYTES):
        found = separators[data[begin : min(begin + PIECE_BYTES, following)]]
        if found.any():
            return begin + int(found.argmax())
    return int(following)


def _piece(raw: np.ndarray, at: int, text_starts: np.ndarray, separators: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    inner = text_starts[np.searchsorted(text_starts, at) : np.searchsorted(text_starts, at + len(raw))] - at
    inside = ~separators[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[inner] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    size = 1 << max(16, int(len(raw)).bit_length())
    forward, inverse = _powers(size)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[raw]] * forward[: len(raw)], out=sums[1:])
    scale, origin = inverse[starts], sums[starts]
    hashes = mix((sums[ends] - origin) * scale)
    heads = [mix((sums[np.minimum(starts + n, ends)] - origin) * scale + np.uint64(n)) for n in prefixes]
    return (starts + at, ends + at, hashes, *heads)


def parts(batch: pa.RecordBatch, sizes: np.ndarray, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that have about ``most`` bytes together; no row is cut."""
    group = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
