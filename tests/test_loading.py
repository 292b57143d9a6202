"""Loading monthly files: what counts as new, what a stop leaves behind, and what fails."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from tripworks.plans.incremental import backfill_fact, refresh_fact
from tripworks.plans.rides import page_records
from tripworks.schemas import GREEN_RAW_FIELDS, struct
from tripworks.session import new_run_dir
from tripworks.sinks.tables import Warehouse
from tripworks.sources.files import scan_parquet_by_name

NOON = dt.datetime(2019, 3, 5, 12)


def green(spark, *trips):
    """Raw green rows from (pickup, dropoff, distance); all other columns are NULL."""
    names = [name for name, _ in GREEN_RAW_FIELDS]
    rows = []
    for pickup, dropoff, distance in trips:
        row = dict.fromkeys(names) | {"lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": dropoff, "trip_distance": distance}
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, struct(GREEN_RAW_FIELDS))


@pytest.mark.parametrize("body", ['[{"vendor_name": "A"}, {"vendor', '{"error": "busy"}', "busy", None])
def test_an_unreadable_page_fails_the_job(spark, body):
    pages = spark.createDataFrame([(1, '[{"vendor_name": "A"}]'), (2, body)], "page long, body string")
    with pytest.raises(Exception, match="page 2|MALFORMED"):
        page_records(pages).collect()


def test_refresh_appends_and_backfill_completes(spark):
    def fact(*rows):
        return spark.createDataFrame([(i, "Green", dt.datetime(2019, 1, d), v) for i, d, v in rows],
                                     "trip_id string, service_type string, pickup_datetime timestamp_ntz, v int")

    w = Warehouse(spark, new_run_dir(spark, "t"), "loading_test")
    refresh_fact(w, "fact", fact(("a", 1, 1), ("b", 5, 1)))
    full = fact(("a", 1, 2), ("late", 3, 2), ("c", 9, 2))
    stored = w.current_paths("fact")
    assert {r.trip_id for r in refresh_fact(w, "fact", full).collect()} == {"a", "b", "c"}
    assert w.current_paths("fact")[: len(stored)] == stored  # earlier rows stay where they are
    reopened = Warehouse(spark, w.root, "loading_test")
    assert [tuple(r)[2:] for r in backfill_fact(reopened, "fact", full).collect()] == [(3, 1, 4)]
    assert {(r.trip_id, r.v) for r in reopened.table("fact").collect()} == {("a", 2), ("b", 1), ("late", 2), ("c", 2)}
    assert [tuple(r)[2:] for r in backfill_fact(reopened, "fact", full).collect()] == [(4, 0, 4)]
    assert all("stored_month=2019-01-01" in p for p in reopened.current_paths("fact"))  # still kept by month


def test_columns_widen_without_losing_values(spark, tmp_path):
    one = spark.sql("SELECT 1.25 AS d, 9007199254740993 AS n, DATE'2020-01-01' AS t, 1 AS x")
    two = spark.sql("SELECT CAST(123456.5 AS DECIMAL(9,1)) AS d, CAST(1.5 AS FLOAT) AS n, TIMESTAMP_NTZ'2020-01-02 03:04:05' AS t, 'x' AS x")
    for name, df in (("1", one), ("2", two)):
        df.write.parquet(str(tmp_path / name))
    got = scan_parquet_by_name(spark, [str(tmp_path / "1"), str(tmp_path / "2")])
    assert dict(got.dtypes) == {"d": "decimal(10,2)", "n": "double", "t": "timestamp_ntz", "x": "string"}
    assert {float(r.d) for r in got.collect()} == {1.25, 123456.5}
