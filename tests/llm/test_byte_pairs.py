import os
import random

import pyarrow as pa
import pytest
import tiktoken

from tessera.llm.byte_pairs import SPLIT_PATTERN, Coder, decode_texts, encode_texts, load_vocabulary, merge

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.isfile(RANKS), reason="needs the vocabulary files that TOKENIZER_DIR names")

PIECES = ["'", "s", "t", "re", "ve", "ll", "d", "m", "'S", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "　", "a", "Be", "é", "ß", "中", "文", "١", "2", "³", ".", "--", "😀", "́", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=Coder(load_vocabulary(RANKS)).ranks, special_tokens={})


def test_ids_equal_those_of_the_tokenizer_library(library):
    draw = random.Random(12)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(30))) for _ in range(20_000)]
    texts += [None, "", "a" * 5_000, "'" * 999, " " * 1_000, "ab" * 700 + "\n", "it's we'll they've'd 'tis"]
    coder = Coder(load_vocabulary(RANKS))
    ids, starts = coder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(x or "") for x in texts]
    assert coder.decode(ids, starts).to_pylist() == [(x or "").encode() for x in texts]


def test_merging_many_pieces_at_once_equals_merging_one():
    draw = random.Random(13)
    coder = Coder(load_vocabulary(RANKS))
    pieces = list({bytes(draw.choice(b"aehinorst \xc3\xa9") for _ in range(draw.randrange(1, 20))) for _ in range(5_000)})
    assert [memoryview(x).cast("i").tolist() for x in coder.merged(pieces)] == [merge(x, coder.ranks) for x in pieces]


def test_rows_and_columns_are_kept(spark, library):
    rows = [(1, "Some text, twice.", "x"), (1, "Some text, twice.", "x"), (None, None, None), (3, "", "y"), (4, "long " * 900_000 + "end", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `odd name` string").selectExpr("*", "'old' AS decoded", "'old' AS Token_ids")
    encoded = encode_texts(docs.repartition(3), RANKS)
    assert encoded.columns == ["doc_id", "odd name", "decoded", "token_ids", "token_starts"]
    found = decode_texts(encoded, RANKS).selectExpr("doc_id", "`odd name`", "token_ids", "token_starts", "CAST(decoded AS string) AS text").collect()
    key = repr
    assert sorted(((r["doc_id"], r["text"], r["odd name"]) for r in found), key=key) == sorted(((a, b or "", c) for a, b, c in rows), key=key)
    for r in found:
        assert r["token_ids"] == library.encode_ordinary(r["text"])
        assert not r["token_starts"] or r["token_starts"][0] == 0


def test_invalid_utf8_and_empty_tables(spark, library):
    broken = spark.createDataFrame([(bytearray(b"a\xffb"),)], "raw binary").selectExpr("CAST(raw AS string) AS text")  # made up for the test
    assert encode_texts(broken, RANKS).first()["token_ids"] == library.encode_ordinary("a�b")
    assert decode_texts(encode_texts(broken.limit(0), RANKS), RANKS).count() == 0


def test_an_unknown_id_fails():
    with pytest.raises(ValueError):
        Coder(load_vocabulary(RANKS)).decode(pa.array([[60_000]], pa.list_(pa.int32())), pa.array([[0]], pa.list_(pa.int32())))
