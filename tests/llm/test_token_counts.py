"""Token counts against the unigram tokenizer of the tokenizers library."""

import os
import random

import pytest

from tripworks.llm.token_counts import SPACE, count_tokens, ranked_vocabulary


def library_for(vocabulary):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    from tokenizers.pre_tokenizers import Metaspace

    library = Tokenizer(Unigram([*vocabulary, ("<unk>", 0.0)], len(vocabulary), False))
    library.pre_tokenizer = Metaspace(SPACE, "always", True)
    return library


def test_counts_equal_the_library(spark):
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    r = random.Random(7)
    parts = ["the", " and", " under", "stand", "ing", "\n", "  ", " größer", "漢字", "👩‍👩", "▁", "zq", ".", " 12", "\x01\x02", "é"]
    texts = ["".join(r.choices(parts, k=r.randrange(1, 25))) for _ in range(800)]
    texts += [None, "", " ", "  ", "x" * 20_000, "\x01" * 300, "ab " * 9_000]  # odd rows, made up
    check(spark, vocabulary, texts)


def test_ties(spark):
    vocabulary = [("a", -1.0), ("aa", -2.0), ("aaa", -3.0), (SPACE, -1.0), (SPACE + "a", -2.0), ("b", -0.5), ("ab", -1.5)]
    check(spark, vocabulary, ["aaaa", "aaaaab", "a b ab", "c", "acca", "ccc b", "aab" * 50])


def check(spark, vocabulary, texts):
    library = library_for(vocabulary)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    rows = count_tokens(df, vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "").ids), repr((texts[row.doc_id] or "")[:60])


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), [("a", 0.0)]).collect() == []


def test_vocabulary_must_not_be_empty(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.createDataFrame([], "doc_id long, text string"), [])
