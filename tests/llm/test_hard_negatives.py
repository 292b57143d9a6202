"""Hard negatives against scores of all pairs."""

import random

import numpy as np
import pytest

from tripworks.llm import hard_negatives
from tripworks.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<float>, label int, part string, rank int"


def by_all_pairs(rows, asked, scale=256):
    used = {i: (label, np.floor(np.array(v, float) * scale).astype(int)) for i, v, label in rows}
    out = []
    for a in sorted(asked):
        label, vector = used[a]
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in used.items() if i != a)
        for ps, p in [(-s, i) for s, i, other in scores if other == label][:5]:
            fits = [(-s, i) for s, i, other in scores if other != label and 80 * ps <= -100 * s <= 100 * ps][:5]
            out += [(a, p, n + 1, i, ps, s) for n, (s, i) in enumerate(fits)]
    return out


def made_up_vectors(count):
    """Clustered vectors with many ties, copies of one vector, zero vectors and unlabelled or broken rows."""
    r = random.Random(count)
    middles = [[r.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    good = [(i, [float(np.float32(round(x + r.gauss(0, 0.3), 1))) for x in r.choice(middles)], r.randrange(3)) for i in range(count)]
    good += [(count + i, good[0][1], i % 3) for i in range(count // 3)] + [(5_000, [0.0] * 8, 1), (5_100, [0.0] * 8, 2)]
    bad = [(6_000, None, 1), (6_100, [1.0] * 7 + [None], 1), (6_200, [float("nan")] * 8, 1), (6_300, [float("inf")] * 8, 2),
           (6_400, [1.0] * 8, None), (None, [1.0] * 8, 1), (6_500, [1.0], 1), (6_600, [], 1)]
    return good, bad


@pytest.mark.parametrize("small", [False, True])
def test_same_as_all_pairs(spark, monkeypatch, small):
    if small:  # several parts, packs, clusters and steps of the walk
        for name, value in {"PART_ROWS": 100, "PACK_ROWS": 8, "CLUSTER_ROWS": 4, "STRIDE": 16}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    good, bad = made_up_vectors(450)
    df = spark.createDataFrame([(*x, "x", 1) for x in good + bad + good[:3]], SCHEMA).repartition(5)
    found = sorted(tuple(x) for x in mine(df, df.where("vec_id % 10 = 0")).collect())
    assert found == sorted(by_all_pairs(good, [i for i, *_ in good if i % 10 == 0]))


def test_large_components_and_few_rows(spark):
    rows = [(1, [3e5, 1.0], 1), (2, [3e5, 2.0], 1), (3, [2.7e5, 1.0], 2), (4, [3e5, 1.5], 2)]
    df = spark.createDataFrame([(*x, "x", 1) for x in rows], SCHEMA)
    assert sorted(tuple(x) for x in mine(df, df, scale=1 << 12).collect()) == by_all_pairs(rows, [1, 2, 3, 4], 1 << 12)
    assert mine(df.limit(1), df).collect() == mine(df.limit(0), df.limit(0)).collect() == []
