"""Removal of repeated passages against a comparison of every window with every other."""

import random
from collections import Counter

import numpy as np
import pytest

from tripworks.llm.passage_trees import deep_suffixes, remove_passages


def by_counting(texts, window):
    words = [(t or "").split() for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up_texts():
    """Texts from few words that share passages of lengths around the limit, edited copies, loops and odd rows."""
    r = random.Random(8)
    piece = lambda n: r.choices(["a", "b", "cé", "猫", "D."], k=n)
    shared = [piece(n) for n in (19, 20, 21, 45, 120)]
    texts = [None, "", "short", "a " * 19, "a " * 21, "a b\n" * 30, "a b " * 30 + "c", " \n\t"]
    for _ in range(80):
        words = piece(r.randrange(0, 40)) + r.choice(shared) + piece(r.randrange(0, 15)) + r.choice(shared)
        texts.append(r.choice([" ", "\n", "  "]).join(words))
        if r.random() < 0.4:
            words[r.randrange(len(words))] = "X"
            texts.append(" ".join(words))
    return [*texts, texts[20], texts[20], texts[21]]


@pytest.mark.parametrize("group_rows", [10_000, 12, 2])
def test_same_words_as_counting_all_windows(spark, group_rows):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, mark string, gram int").repartition(3)
    rows = {x.row.doc_id: (x.n_words, x.n_removed, x.text) for x in remove_passages(df, 20, group_rows).collect()}
    assert [rows[i] for i in range(len(texts))] == by_counting(texts, 20)


def test_empty_table_and_missing_ids(spark):
    assert remove_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = spark.createDataFrame([(None, "a b " * 40), (None, "b"), (None, "b"), (1, None)], "doc_id long, text string")
    assert sorted((x.n_words, x.n_removed, x.text) for x in remove_passages(rows).collect()) == [(0, 0, ""), (1, 0, "b"), (1, 0, "b"), (80, 80, "")]


def test_trees_of_several_groups():
    words = np.array([1, 2, 3, 9, 1, 2, 3, 8, 1, 2, 4])
    starts, groups = np.arange(9), np.array([0] * 8 + [1])
    assert deep_suffixes(words, starts, groups, 3).tolist() == [0, 4]
    assert sorted(deep_suffixes(words, starts, groups, 2).tolist()) == [0, 1, 4, 5]
