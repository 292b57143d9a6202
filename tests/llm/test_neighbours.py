"""Forest search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tripworks.llm import neighbours
from tripworks.llm.neighbours import nearest


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q, v in queries:
        distance = np.sqrt(((matrix - np.array(v, np.float32).astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(distance[i])) for i in order]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_spread_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6_000, 32))
    vectors[3_000:4_000] = vectors[0]  # a third of all queries share one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = answers(nearest(df, df.where("vec_id % 50 = 0")))
    want = brute_force(rows, rows[::50], 10)
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    found = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert found >= 0.9 * 10 * len(want)
    assert got[3_000] == want[3_000]  # ties go to the smaller vec_id


@pytest.mark.parametrize("centres", [0, 2_500])
def test_recall_on_a_large_table(spark, centres):
    """Evenly spread vectors, whose neighbours are hardly nearer than the rest, and vectors in tight groups."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(50_000, 48)).astype(np.float32)
    if centres:
        vectors = rng.normal(size=(centres, 48)).astype(np.float32)[np.arange(50_000) % centres] + vectors / 20
    flat = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 48).cast(pa.list_(pa.float32()))
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(50_000), "embedding": flat})).repartition(4)
    got = answers(nearest(df, df.where("vec_id % 125 = 0")))
    asked = np.arange(0, 50_000, 125)
    assert sorted(got) == asked.tolist()
    distance = (vectors[asked] ** 2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * vectors[asked] @ vectors.T
    distance[np.arange(len(asked)), asked] = np.inf
    want = np.argpartition(distance, 10, axis=1)[:, :10].tolist()
    found = sum(len({i for i, _ in got[q]} & set(near)) for q, near in zip(asked.tolist(), want, strict=True))
    assert found >= 0.9 * 10 * len(want)


@pytest.mark.parametrize("count", [500, 2_000])
def test_recall_with_few_queries(spark, monkeypatch, count):
    monkeypatch.setattr(neighbours, "PART_ROWS", 1)  # leaves in parts
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", count // 2)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(count).normal(size=(count, 16)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    plan = nearest(df, df.where("vec_id % 100 = 0"))
    got, want = answers(plan), brute_force(rows, rows[::100], 10)
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 9 * len(want)
    assert "FlatMapCoGroups" in plan._jdf.queryExecution().toString()


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (2, [0.0, 1.0])]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<float>, rank int, point string")
    usable = [r for r in rows[:3]]
    got = answers(nearest(df, df))
    assert got == brute_force(usable, usable, 10)
    none = df.where("vec_id = 4")
    assert nearest(none, none).collect() == []
