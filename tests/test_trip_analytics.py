"""Travel times, quarterly growth and the quarantine on rows with known answers."""

import datetime as dt

from tripworks.plans.checks import broken_columns
from tripworks.plans.warehouse import quarterly_revenue_growth, route_travel_times


def at(minute, second=0):
    return dt.datetime(2020, 1, 1, 10) + dt.timedelta(minutes=minute, seconds=second)


def test_route_travel_times(spark):
    minutes = [1, 2, 3, 4, 5, 6, 7, 8, 9, 30]
    rows = [(1, 2, at(0), at(m), m) for m in minutes]
    rows += rows[:4]  # repeated rows count once
    rows += [(1, 2, at(5), at(4), 0), (1, 2, None, at(4), 0), (1, 2, at(4), None, 0)]  # no usable duration
    rows += [(None, 9, at(0, 59), at(1, 1), 0), (None, 9, at(0), at(3), 1), (None, 9, at(0), at(9), 2)]
    trips = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, "
                                        "dropoff_datetime timestamp_ntz, n int")
    zones = spark.createDataFrame([(1, "b", "East"), (2, "b", "West")], "location_id int, borough string, zone string")
    got = {tuple(r) for r in route_travel_times(trips, zones).collect()}
    assert got == {(1, 2, "East", "West", 10, 5, 9), (None, 9, None, None, 3, 3, 9)}


def test_quarterly_growth_compares_with_the_same_quarter(spark):
    rows = [("Green", dt.datetime(2019, 2, 1), 10), ("Green", dt.datetime(2019, 8, 1), 7), ("Green", dt.datetime(2020, 3, 31), 15),
            ("Green", dt.datetime(2020, 1, 1), None), ("Green", None, 5), ("Yellow", dt.datetime(2021, 1, 1), None)]
    fact = spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp_ntz, total_amount int").selectExpr(
        "service_type", "pickup_datetime", "CAST(total_amount AS DECIMAL(18,3)) AS total_amount")
    got = {(r.service_type, r.quarter_start.isoformat()): r for r in quarterly_revenue_growth(fact).collect()}
    assert set(got) == {("Green", "2019-01-01"), ("Green", "2019-07-01"), ("Green", "2020-01-01"), ("Yellow", "2021-01-01")}
    r = got["Green", "2020-01-01"]
    assert (r.trips, r.trips_year_ago, r.trips_growth_pct, r.revenue_growth_pct) == (2, 1, 100.0, 50.0)
    assert got["Yellow", "2021-01-01"].revenue is None and got["Green", "2019-07-01"].trips_year_ago is None


def test_broken_columns_are_named_in_order(spark):
    names = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "store_and_fwd_flag",
             "trip_type", "total_amount", "payment_type"]
    good = (1, 6, 7, 8, at(0), "Y", 2, 1, 3)
    rows = [good, (None, None, None, None, at(0), None, None, 1, None), (5, 99, 0, 8, None, "y", 3, None, 9)]
    trips = spark.createDataFrame(rows, ", ".join(f"{n} {'timestamp_ntz' if 'time' in n else 'string' if 'flag' in n else 'int'}" for n in names))
    zones = spark.createDataFrame([(7,), (8,)], "locationid int")
    codes = spark.createDataFrame([(3,)], "payment_type int")
    got = [r.broken_columns for r in broken_columns(trips, zones, codes).collect()]
    assert sorted(got) == [[], [], ["vendor_id", "rate_code_id", "pickup_location_id", "pickup_datetime", "store_and_fwd_flag",
                                    "trip_type", "total_amount", "payment_type"]]
