"""Demand reports on rows with known answers."""

import datetime as dt

from tripworks.plans.demand import daily_zone_demand, peak_trips_under_way


def test_expected_demand_is_the_mean_of_four_weeks(spark):
    first, last = dt.date(2020, 1, 1), dt.date(2020, 1, 30)
    starts = [(1, 9), (1, 10), (8, 9), (22, 0), (29, 23)]
    rows = [("Green", 7, dt.datetime(2020, 1, d, h)) for d, h in starts]
    rows += [("Green", 7, None), ("Green", 99, dt.datetime(2020, 1, 1)), ("Green", None, dt.datetime(2020, 1, 1)),
             ("Green", 7, dt.datetime(2019, 12, 31, 23))]
    fact = spark.createDataFrame(rows, "service_type string, pickup_location_id int, pickup_datetime timestamp_ntz")
    zones = spark.createDataFrame([(7, "East"), (8, "East"), (None, "None")], "location_id int, zone string")
    got = {(r.service_type, r.location_id, r.pickup_day.day): (r.trips, r.expected_trips)
           for r in daily_zone_demand(fact, zones, first, last).collect()}
    assert len(got) == 2 * 2 * 30
    assert got["Green", 7, 1] == (2, None) and got["Green", 7, 28] == (0, None)
    assert got["Green", 7, 29] == (1, 1.0) and got["Green", 7, 30] == (0, 0.0)
    assert sum(trips for trips, _ in got.values()) == 5


def test_peak_counts_trips_from_earlier_days(spark):
    def at(day, hour=0):
        return dt.datetime(2020, 1, day, hour)

    rows = [(at(1, 22), at(4)), (at(1, 23), at(2, 1)), (at(2, 1), at(2, 2)), (at(4, 5), at(4, 6)), (at(4, 6), at(4, 7)),
            (at(5), at(5)), (at(6, 2), at(6, 1)), (None, at(1)), (at(1), None)]
    fact = spark.createDataFrame([("Green", *r) for r in rows], "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {(r.trip_day.day, r.peak_trips, r.peak_at) for r in peak_trips_under_way(fact).collect()}
    # on the 3rd no trip begins; the trip that ends at midnight isn't under way on the 4th
    assert got == {(1, 2, at(1, 23)), (2, 2, at(2)), (4, 1, at(4, 5))}
    assert peak_trips_under_way(fact.limit(0)).collect() == []
