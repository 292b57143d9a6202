"""Stages of the corpus pipeline, alone and in a row, on made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, row string, mark int, n_chars long"


def words(r, n, longest=8):
    return " ".join("".join(r.choices("abcdefghij", k=r.randrange(2, longest))) for _ in range(n))


def test_repeated_passage_of_just_over_fifty_words_goes(spark):
    r = random.Random(3)
    own = [words(r, 80) for _ in range(4)]
    usual, short_words = words(r, 51), words(r, 51, 6)
    assert len(usual) < 400 and len(short_words) < 250
    texts = [f"{own[0]}\n{usual}\n", f"{usual}\n{own[1]}\n", f"{own[2]}\n{short_words}\n", f"{short_words}\n{own[3]}\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.text.strip() for x in corpus_pipeline.suffix_stage(spark, df, "").collect()}
    assert got == dict(enumerate(own))


def odd_rows():
    """Clean texts, equal rows with and without a doc_id, edited copies, and rows without text; columns clash with the library's own names."""
    r = random.Random(4)
    clean = [(i, words(r, 120), "x", i, None) for i in range(6)]
    copied = words(r, 150)
    same = [(10, copied, "x", 1, 5)] * 3 + [(11, copied + " end", None, None, None), (None, copied, "y", 2, 1)]
    nameless = [(None, words(r, 90), "z", 3, 0)] * 2
    return [*clean, *same, *nameless, (20, None, "x", 1, 1), (21, "", "x", 1, 1), (None, None, None, None, None)]


def test_one_row_of_each_group_stays(spark):
    df = spark.createDataFrame(odd_rows(), SCHEMA).repartition(4)
    kept = corpus_pipeline.near_duplicate_stage(spark, df, "")
    assert kept.columns == df.columns
    rows = kept.collect()
    assert sorted(x.doc_id for x in rows if x.doc_id is not None) == [0, 1, 2, 3, 4, 5, 10, 20, 21]
    assert sorted(x.text is None for x in rows if x.doc_id is None) == [False, True]


@pytest.mark.parametrize("rows", [odd_rows(), []])
def test_all_stages_in_a_row(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x.doc_id for x in pieces} == ({0, 1, 2, 3, 4, 5, 10, None} if rows else set())
    assert all(x.doc_tokens > 1 for x in pieces)
