"""Fare estimates: held-out accuracy, and defined results for odd trips."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from tripworks import jobs
from tripworks.plans.fares import estimate_fares, learn_fares

TRIPS = ("trip_id string, service_type string, rate_code_id int, pickup_location_id int, trip_distance decimal(18,3), "
         "fare_amount decimal(18,3)")


def test_estimates_beat_the_median_fare(spark, small_dir):
    estimates = jobs.estimate_fares(spark, small_dir)
    trips = jobs.fact_trips(spark, small_dir).select("trip_id", "trip_distance", "pickup_datetime", "fare_amount")
    median = trips.where(F.year("pickup_datetime") == 2019).agg(F.median("fare_amount")).first()[0]
    year = trips.where(F.year("pickup_datetime") == 2020)
    assert estimates.count() == year.count() == estimates.where("abs(estimated_fare) < 1e6").count()
    held_out = estimates.join(year.select("trip_id", "trip_distance"), "trip_id").where("fare_amount > 0 AND trip_distance < 100")
    error, usual = held_out.agg(F.avg(F.abs(F.col("fare_amount") - F.col("estimated_fare"))),
                                F.avg(F.abs(F.col("fare_amount") - F.lit(median)))).first()
    print("mean error", error, "of", usual)
    assert error < 0.4 * usual


def test_groups_without_trips_use_wider_ones(spark):
    # made-up trips: 3 + 2 a mile at location 1, 3 + 4 a mile at location 2, a fixed fare under rate code 2
    past = [(f"a{i}", "Green", 1, 1 + i % 2, D(1 + i // 2 % 9), D(3 + (2 + 2 * (i % 2)) * (1 + i // 2 % 9))) for i in range(180)]
    past += [(f"b{i}", "Green", 2, None, D(1 + i % 5), D(52)) for i in range(60)]
    past += [("c", "Green", 1, 1, D(90000), D(5)), ("d", "Green", 1, 1, D(2), D(-7)), ("e", None, None, None, None, None)]
    learned = learn_fares(spark.createDataFrame(past, TRIPS))
    now = [("own", "Green", 1, 1, D(10), None), ("wider", "Green", 1, 9, D(10), None), ("fixed", "Green", 2, None, D(3), None),
           ("far", "Green", 1, 1, D(90000), None), ("unseen", "Blue", None, None, None, None)]
    got = {r.trip_id: r.estimated_fare for r in estimate_fares(spark.createDataFrame(now, TRIPS), learned).collect()}
    assert abs(got["own"] - 23) < 1e-6 and abs(got["wider"] - 33) < 1e-6 and abs(got["fixed"] - 52) < 1e-6
    assert abs(got["far"] - 203) < 1e-6 and 18 < got["unseen"] < 28
    nothing = estimate_fares(spark.createDataFrame(now, TRIPS), learn_fares(spark.createDataFrame([], TRIPS)))
    assert [r.estimated_fare for r in nothing.collect()] == [0.0] * 5
