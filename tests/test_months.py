"""Tables kept by month: what a change rewrites, and what the recurring warehouse run reads and leaves alone."""

import datetime as dt

import pytest

from tests.conftest import rows_of
from tripworks.operators.relational import after_high_water_mark
from tripworks.plans import warehouse as wh
from tripworks.plans.corrections import replace_files
from tripworks.plans.incremental import refresh_fact, upsert_fact
from tripworks.plans.recurring import refresh_warehouse
from tripworks.schemas import GREEN_RAW_FIELDS
from tripworks.session import new_run_dir
from tripworks.sinks.months import in_months, months_of, replace_months
from tripworks.sinks.tables import Warehouse

SCHEMA = "trip_id string, pickup_datetime timestamp_ntz, v int"


def day(month, d=1):
    return dt.datetime(2019, month, d)


@pytest.fixture
def w(spark):
    return Warehouse(spark, new_run_dir(spark, "t"), "months_test")


def test_upsert_leaves_other_months_where_they_are(spark, w):
    fact = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    upsert_fact(w, "fact", fact(("a", day(1), 1), ("b", day(2), 1), ("c", day(3), 1), ("d", None, 1)))
    before = set(w.current_paths("fact"))
    merged = upsert_fact(w, "fact", fact(("b", day(2), 2), ("e", day(5), 2)))
    assert rows_of(merged) == rows_of(fact(("a", day(1), 1), ("b", day(2), 2), ("c", day(3), 1), ("d", None, 1), ("e", day(5), 2)))
    after = set(w.current_paths("fact"))
    assert len(before & after) == 3 and len(after) == 5
    assert "Union" not in merged._jdf.queryExecution().optimizedPlan().toString()  # one scan, however many folders
    wider = upsert_fact(w, "fact", fact(("c", day(3), 3)).selectExpr("*", "'x' AS added"))
    assert {(r.trip_id, r.v, r.added) for r in wider.collect()} == {("a", 1, None), ("b", 2, None), ("c", 3, "x"), ("d", 1, None), ("e", 2, None)}


def test_refresh_adds_columns_and_nothing_else_when_there_is_nothing_later(spark, w):
    fact = lambda *rows: spark.createDataFrame(rows, SCHEMA)
    refresh_fact(w, "fact", fact(("a", day(1), 1)))
    stored = w.current_paths("fact")
    assert refresh_fact(w, "fact", fact(("a", day(1), 2), ("z", None, 2))).count() == 1
    assert refresh_fact(w, "fact", fact(("a", day(1), 2)).selectExpr("*", "1 AS added")).columns == ["trip_id", "pickup_datetime", "v"]
    assert w.current_paths("fact") == stored
    grown = refresh_fact(w, "fact", fact(("b", day(1, 9), 2)).selectExpr("*", "1 AS added"))
    assert {(r.trip_id, r.added) for r in grown.collect()} == {("a", None), ("b", 1)}


def test_nothing_is_later_than_a_table_without_times(spark, w):
    fact = spark.createDataFrame([("a", None, 1)], SCHEMA)
    refresh_fact(w, "fact", fact)
    assert refresh_fact(w, "fact", fact.union(spark.createDataFrame([("b", day(1), 1)], SCHEMA))).count() == 1
    assert after_high_water_mark(fact, fact.limit(0), "pickup_datetime").count() == 1


def test_months_as_ranges(spark):
    times = [None, *(dt.datetime(y, m, d) for y in (2018, 2019) for m in (1, 2, 3, 12) for d in (1, 28))]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    for months in (set(), {None}, {dt.date(2018, 12, 1), dt.date(2019, 1, 1)}, {None, dt.date(2019, 3, 1), dt.date(2018, 1, 1)}):
        found = df.where(in_months("t", months))
        assert months_of(found, "t") == months
        assert found.count() + df.where(~in_months("t", months)).count() == len(times)


def land(folder, month, *trips):
    """A made-up green file of (pickup, dropoff minute, zone, total)."""
    names = [name for name, _ in GREEN_RAW_FIELDS]
    lines = [",".join(names)]
    for pickup, minute, zone, total in trips:
        row = {"VendorID": 2, "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": pickup.replace(minute=minute), "PULocationID": zone,
               "DOLocationID": zone, "total_amount": total, "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1}
        lines.append(",".join(str(row.get(n, "")) for n in names))
    (folder / f"green_tripdata_2019-{month:02d}.csv").write_text("\n".join(lines) + "\n")


def test_recurring_run_touches_only_the_months_in_new_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "taxi_zones.csv").write_text("locationid,borough,zone,service_zone\n1,B,One,S\n2,B,Two,S\n")
    (landing / "payment_codes.csv").write_text("payment_type,description\n0,Unknown\n1,Card\n")
    land(landing, 1, (day(1, 5), 9, 1, 10.0), (day(1, 6), 9, 2, 20.0))
    land(landing, 2, (day(2, 5), 9, 1, 30.0), (day(1, 7), 9, 1, 5.0))
    land(landing, 4)  # only a header
    w = Warehouse(spark, f"{tmp_path}/warehouse", "recurring_test")
    run = lambda: refresh_warehouse(spark, str(landing), w.root, w.schema)
    run()
    first = {name: set(w.current_paths(name)) for name in ("int_trips", "fct_trips", "green_tripdata", "fct_monthly_zone_revenue")}
    run()
    assert first == {name: set(w.current_paths(name)) for name in first}  # nothing new, nothing written

    land(landing, 3, (day(2, 5), 3, 1, 31.0), (day(3, 5), 9, 2, 40.0))  # the first replaces a February trip, as it ended earlier
    revenue = run()
    kept = first["int_trips"] & set(w.current_paths("int_trips"))
    assert [p.rsplit("=", 1)[1] for p in kept] == ["2019-01-01"]
    assert first["fct_trips"] < set(w.current_paths("fct_trips"))
    raw = w.table("green_tripdata")
    trips = wh.trips_unioned(wh.stage_green(raw), wh.stage_yellow(w.table("yellow_tripdata")))
    assert rows_of(w.table("int_trips")) == rows_of(wh.trips_enriched(trips, w.table("payment_type_lookup")))
    assert rows_of(revenue) == rows_of(wh.monthly_zone_revenue(w.table("fct_trips")))
    assert w.table("fct_trips").count() == 5


def test_a_busy_month_or_file_is_written_by_all_tasks(spark):
    w = Warehouse(spark, new_run_dir(spark, "t"), "busy_month")
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "TIMESTAMP_NTZ'2019-03-05 12:00:00' AS at", "'a.csv' AS source_file")
    assert len(replace_months(w, "by_month", rows, "at").inputFiles()) == 4
    assert len(replace_files(w, "by_file", rows, ["a.csv"]).inputFiles()) == 4


def test_rows_are_not_sorted_before_they_are_written_by_month(spark):
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 24
