"""Removal of repeated strings against a comparison of every string with every other."""

import random
from collections import Counter

import pytest

from tripworks.llm.suffix_dedup import deep_shallow, remove_repeats


def by_counting(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


def made_up_texts():
    """Random texts that share passages of lengths around the limit, edited copies, loops and odd rows."""
    r = random.Random(8)
    piece = lambda n: "".join(r.choices("abcdé \n", k=n))
    shared = [piece(n) for n in (60, 90, 110, 150, 400)]
    texts = [None, "", "short", "a" * 99, "a" * 101, "ab" * 200, "ab" * 150 + "c"]
    for _ in range(60):
        text = piece(r.randrange(0, 200)) + r.choice(shared) + piece(r.randrange(0, 80)) + r.choice(shared)
        texts.append(text)
        if r.random() < 0.4:
            at = r.randrange(len(text))
            texts.append(text[:at] + "X" + text[at:])
    return [*texts, texts[20], texts[20], texts[21]]


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_same_bytes_as_counting_all_strings(spark, group_rows):
    texts = made_up_texts()
    want = by_counting([(t or "").encode() for t in texts], 100)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, mark string").repartition(3)
    rows = {x.row.doc_id: x for x in remove_repeats(df, length=100, group_rows=group_rows).collect()}
    assert len(rows) == len(texts)
    for i, kept in enumerate(want):
        assert bytes(rows[i].kept) == kept, i
        assert rows[i].n_bytes - len(kept) == sum(s.end - s.start for s in rows[i].removed) == rows[i].n_repeated


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_shorter_repeats_are_counted_and_stay(spark, group_rows):
    texts = made_up_texts()
    data = [(t or "").encode() for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {x.row.doc_id: x for x in remove_repeats(df, length=140, reported=70, group_rows=group_rows).collect()}
    for i, (kept, unique) in enumerate(zip(by_counting(data, 140), by_counting(data, 70), strict=True)):
        assert bytes(rows[i].kept) == kept, i
        assert rows[i].n_repeated == len(data[i]) - len(unique), i


def test_order_is_sorted():
    r = random.Random(9)
    stem = r.randbytes(90)
    texts = [stem[: r.randrange(91)] + r.choice([b"", stem, b"\x00", b"\xff" * 50]) + r.randbytes(r.randrange(3)) for _ in range(2_000)]
    assert [texts[i] for i in deep_shallow(texts)] == sorted(texts)
    assert deep_shallow([]) == []


def test_empty_table_and_missing_ids(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = spark.createDataFrame([(None, "a" * 500), (None, "b"), (1, None)], "doc_id long, text string")
    assert sorted(bytes(x.kept) for x in remove_repeats(rows).collect()) == [b"", b"", b"b"]
