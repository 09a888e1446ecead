import random

import pyarrow as pa
import pytest

from tessera.llm import textops
from tessera.llm.textops import LOWER, words


@pytest.mark.parametrize("piece", [7, 64, 1 << 21])
def test_words_equal_a_plain_split(monkeypatch, piece):
    monkeypatch.setattr(textops, "PIECE_BYTES", piece)
    draw = random.Random(3)
    texts = ["".join(draw.choice("aAbB é中 \t\n\v.") for _ in range(draw.randrange(40))) for _ in range(200)] + [None, "", "   ", "x" * 500]
    found = words(pa.array(texts, pa.string()))
    names = {}
    for i, text in enumerate(texts):
        own = slice(found.offsets[i], found.offsets[i + 1])
        expected = (text or "").encode().lower().split()
        assert [bytes(LOWER[found.data[a:b]]) for a, b in zip(found.starts[own], found.ends[own])] == expected
        for word, value in zip(expected, found.hashes[own].tolist()):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_prefix_hashes_are_shared_by_words_that_begin_alike():
    found = words(pa.array(["lowered LOWEST low"]), prefixes=(4,))
    a, b, c = found.prefixes[4].tolist()
    assert a == b != c


def test_sliced_and_empty_columns():
    column = pa.array(["a b", "c", None, "d e f"])
    assert words(column.slice(1)).offsets.tolist() == [0, 1, 1, 4]
    assert words(column.slice(0, 0)).offsets.tolist() == [0]
