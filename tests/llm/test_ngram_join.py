"""The blocked n-gram join against a comparison of all pairs."""

import random
import re

from tripworks.llm.ngram_join import near_duplicates


def by_all_pairs(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {(d, len(s), top(d)) for d, s in sets.items()}


def rows_with_copies():
    """Made-up texts: chains of edits, exact copies, a passage most texts share, odd rows."""
    r = random.Random(5)
    word = lambda: r.choice("abcdefgh") + str(r.randrange(40))
    shared = " ".join(word() for _ in range(30))
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE\ttwo", "É é", "é É", "x " * 500, "x " * 900, "w\x1cx y\x85z"]
    for _ in range(25):
        text = [word() for _ in range(r.choice([3, 20, 60, 150]))]
        for _ in range(r.choice([1, 2, 6])):
            texts.append(" ".join(text) + (" " + shared if r.random() < 0.6 else ""))
            text[r.randrange(len(text))] = word()
    ids = r.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_groups_equal_all_pairs(spark):
    rows = rows_with_copies()
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, n string, id int").repartition(3)
    for words, percent in ((4, 85), (5, 80), (1, 50)):
        got = [tuple(r) for r in near_duplicates(df, words, percent).collect()]
        assert len(got) == len(rows)
        assert set(got) == by_all_pairs(rows, words, percent)


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(rows).collect()), key=str)
    assert got == [(3, 1, 3), (3, 1, 3), (None, 1, 3)]
