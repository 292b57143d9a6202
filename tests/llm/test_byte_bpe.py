"""Byte-level BPE against the reference tokenizer libraries, and as a round trip."""

import os
import random

import pytest

from tripworks.llm.byte_bpe import PerfectHash, decode, encode, read_ranks
from tripworks.llm.pretokens import SPLIT_PATTERN


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts():
    """Made-up texts: runs of all kinds of white space, marks and letters, and very long pieces."""
    r = random.Random(3)
    parts = [" ", "  ", "   ", "\n", " \n", "\n\n ", "\t", " ", " ", "\x1c", "\x85", "'s", "'LL", "don't", "it's", "é",
             "word", "Zufällig", "12", "٣", "##", "...", "<|endoftext|>", "漢字", "👩‍👩‍👧", "é", "\r\n", "a"]
    texts = ["".join(r.choices(parts, k=r.randrange(1, 30))) for _ in range(1500)]
    return [None, "", " ", "  ", "x" * 20_000, "ab" * 9_000, " " * 5_000 + "a", "qzj" * 3_000, *texts]


def test_same_ids_as_the_library_and_a_round_trip(spark, ranks_path):
    import tiktoken

    vocabulary = read_ranks(spark, ranks_path)
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    texts = odd_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS ids").repartition(4)
    rows = decode(encode(df, ranks_path), ranks_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), repr(text[:80])
        assert bytes(row.bytes) == text.encode()


def test_perfect_hash_is_minimal():
    keys = [str(i * i).encode() for i in range(5_000)]
    table = PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(len(keys)))
    assert sorted(table.values) == list(range(len(keys)))
    assert table.find(b"none") == -1 and PerfectHash([]).find(b"x") == -1


def test_empty_table(spark, ranks_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(empty, ranks_path), ranks_path).collect() == []
