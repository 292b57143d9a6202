"""Operators checked against brute-force answers on small hand-built rows,
including NULL keys, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tripworks import jobs
from tripworks.operators.aggregates import approx_count_distinct, count_distinct
from tripworks.operators.ordering import preview, top_k
from tripworks.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_relationship,
    check_unique,
    check_unique_combination,
)
from tripworks.operators.windows import dedupe_first

TRIPS = [
    # key, pickup, dropoff, fare
    (1, 10, 12, 5.0),
    (1, 10, 11, 7.0),   # same key, earlier dropoff: kept
    (1, 10, None, 1.0),  # NULL dropoff sorts last
    (2, 20, 25, 3.0),
    (2, 20, 25, 3.0),   # exact copy
    (None, 30, 31, 2.0),
    (None, 30, 30, 9.0),  # NULL key forms its own group
    (3, None, 40, 4.0),
]


def _trips(spark):
    return spark.createDataFrame(TRIPS, "k int, pickup int, dropoff int, fare double")


def _brute_dedupe(rows):
    """First row per (k, pickup) by dropoff then fare, NULLs last."""
    def order(r):
        return tuple((v is None, v if v is not None else 0) for v in (r[2], r[3]))
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    return sorted(best.values(), key=repr)


def test_dedupe_first_matches_brute_force(spark):
    got = dedupe_first(_trips(spark), ["k", "pickup"], ["dropoff"])
    assert got.columns == ["k", "pickup", "dropoff", "fare"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_dedupe(TRIPS)


def test_dedupe_first_collapses_a_hot_key(spark):
    # One key holds most rows; the result still has one row per key.
    rows = [(7, 1, i % 50, float(i)) for i in range(5000)] + [(8, 1, 3, 1.0)]
    df = spark.createDataFrame(rows, "k int, pickup int, dropoff int, fare double").repartition(8)
    got = {r.k: (r.dropoff, r.fare) for r in dedupe_first(df, ["k", "pickup"], ["dropoff"]).collect()}
    assert got == {7: (0, 0.0), 8: (3, 1.0)}


@pytest.mark.parametrize("n,more", [(3, True), (7, False), (10, False)])
def test_preview_flags_more_rows(spark, n, more):
    df = spark.range(7).repartition(3)
    got = preview(df, n).collect()
    assert len(got) == min(n, 7)
    assert all(r.more is more for r in got)
    assert len({r.id for r in got}) == len(got)


def test_preview_of_an_empty_table(spark):
    assert preview(spark.range(0), 5).collect() == []


def test_top_k_picks_the_largest(spark):
    df = spark.createDataFrame([(i, i * 7 % 11) for i in range(30)], "i int, v int")
    got = [r.v for r in top_k(df, [F.col("v").desc(), F.col("i")], 3).collect()]
    assert got == sorted((i * 7 % 11 for i in range(30)), reverse=True)[:3]


def test_distinct_counts_ignore_null(spark):
    values = [i % 37 for i in range(2000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v int")
    exact = count_distinct(df, "v", "n").first().n
    assert exact == 37
    approx = approx_count_distinct(df, "v", "n").first().n
    assert abs(approx - exact) <= 2


def test_quality_checks_match_brute_force(spark):
    rows = [("a", 1), ("a", 2), ("b", None), (None, 3), (None, 3), ("c", 9)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert check_not_null(df, "v").count() == 1
    # NULL is not a repeated value for uniqueness.
    assert {tuple(r) for r in check_unique(df, "k").collect()} == {("a", 2)}
    # NULL passes an accepted-values test.
    assert {tuple(r) for r in check_accepted_values(df, "k", ["a", "b"]).collect()} == {("c", 1)}
    # NULLs group together for a combination test.
    assert {tuple(r) for r in check_unique_combination(df, ["k", "v"]).collect()} == {(None, 3, 2)}
    parent = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    assert {tuple(r) for r in check_relationship(df, "v", parent, "v").collect()} == {(3, 2), (9, 1)}


def test_approx_distinct_pickup_locations_is_close(spark, data_root):
    small = os.path.join(data_root, "sf0.01")
    est = jobs.approx_distinct_pickup_locations(spark, small).first()[0]
    exact = jobs.distinct_pickup_locations(spark, small).first()[0]
    assert abs(est - exact) <= max(2, 0.05 * exact)


def test_preview_rows_job(spark, data_root):
    got = jobs.preview_rows(spark, os.path.join(data_root, "sf0.001"))
    rows = got.collect()
    assert len(rows) == 20
    assert all(r[-1] is True for r in rows)


def test_adhoc_sql_runs_user_text(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    got = jobs.adhoc_sql(spark, small, "SELECT count(*) AS n FROM taxi.green_trips").first().n
    want = spark.read.parquet(os.path.join(small, "green_trips.parquet")).count()
    assert got == want
    plain = jobs.adhoc_sql(spark, small, "SELECT count(*) AS n FROM taxi_zones").first().n
    assert plain == spark.read.parquet(os.path.join(small, "taxi_zones.parquet")).count()


def test_run_quality_checks_agrees_with_single_checks(spark, data_root):
    odd = os.path.join(data_root, "odd")
    suite = jobs.run_quality_checks(spark, odd)
    assert suite.columns == ["test", "model", "column_name", "failing_rows", "status"]
    rows = suite.collect()
    assert {r.status for r in rows} <= {"pass", "fail"}
    assert all((r.failing_rows == 0) == (r.status == "pass") for r in rows)
    orphans = {}
    for r in jobs.fact_orphan_locations(spark, odd).collect():
        orphans[r.column_name] = orphans.get(r.column_name, 0) + r.occurrences
    for r in rows:
        if r.test == "relationships":
            assert r.failing_rows == orphans.get(r.column_name, 0)
    staging = {(r.model, r.column_name): r.failing_rows for r in jobs.staging_not_null_checks(spark, odd).collect()}
    for r in rows:
        if r.test == "not_null" and (r.model, r.column_name) in staging:
            assert r.failing_rows == staging[(r.model, r.column_name)]
