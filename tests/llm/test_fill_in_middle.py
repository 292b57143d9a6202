"""Fill-in-the-middle examples against cuts made line by line."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripworks.llm.fill_in_middle import RankIndex, fill_in_middle, restored


def by_lines(doc_id, text, percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 0)])
def test_cuts_and_round_trip(spark, percent, suffix_first):
    r = random.Random(2)
    texts = [None, "", "\n", "\n\n\n", "one line", "ends with <S", "a<\n", "has <M> inside", "\r\n x y\n", "é\n" * 9_000, "long " * 100_000]
    texts += ["".join(r.choices(["a", "猫", "é ", "\n", "word "], k=r.randrange(1, 200))) for _ in range(150)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "a\nb\nc\n", None, None), (12, texts[12], "x", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string, output string").repartition(3)
    made = fill_in_middle(df, percent=percent, suffix_first=suffix_first).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    key = lambda x: (x[0] is None, x[0] or 0, str(x[1:]))
    want = sorted(((i, *by_lines(i, t, percent, suffix_first), t or "") for i, t, *_ in rows), key=key)
    assert sorted(((x.row.doc_id, *x[1:]) for x in made), key=key) == want


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("error", [0, 3, 2_000, 1 << 20])
def test_index_gives_every_number(error):
    r = np.random.default_rng(1)
    values = np.cumsum(np.concatenate([r.integers(0, 90, 3_000), [10**6], np.zeros(500, int), r.integers(0, 9, 2_000) ** 5]))
    index = RankIndex.fit(values, error)
    assert [index[i] for i in range(len(values))] == values.tolist()
    assert np.abs(index.residuals).max() <= error + 1
    assert len(index.firsts) < len(values)
    assert len(RankIndex.fit(values[:0]).firsts) == 0
