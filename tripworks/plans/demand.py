"""Demand reports on the trip fact: daily pickups against what is usual, and trips under way at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERVICES = ("Green", "Yellow")
WEEKS = 4  # earlier weeks whose mean is the expected demand


def daily_zone_demand(fact: DataFrame, zones_dim: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trips per service, pickup location and day from ``first`` to ``last``, idle days included.

    ``expected_trips`` is the mean over the same weekday of the ``WEEKS`` weeks
    before, and NULL where ``first`` is less than that ago.  Trips are counted
    before the days are filled in, so only one row per location and day takes
    part in the rest.  A location listed twice counts once, under its first
    zone name.  Trips without a pickup time, or from locations not in the
    lookup, are left out.
    """
    key = ["service_type", "location_id", "pickup_day"]
    day = F.col("pickup_datetime").cast("date")
    counts = (fact.where(day.between(F.lit(first), F.lit(last)))
              .groupBy("service_type", F.col("pickup_location_id").alias("location_id"), day.alias("pickup_day"))
              .agg(F.count(F.lit(1)).alias("trips")))
    locations = zones_dim.where("location_id IS NOT NULL").groupBy("location_id").agg(F.min("zone").alias("zone"))
    days = (locations.withColumn("service_type", F.explode(F.array(*map(F.lit, SERVICES))))
            .withColumn("pickup_day", F.explode(F.sequence(F.lit(first), F.lit(last)))))
    filled = days.join(counts, key, "left").withColumn("trips", F.coalesce("trips", F.lit(0).cast("bigint")))
    by_day = Window.partitionBy("service_type", "location_id").orderBy("pickup_day")
    earlier = sum((F.lag("trips", 7 * week).over(by_day) for week in range(2, WEEKS + 1)), F.lag("trips", 7).over(by_day))
    return filled.select("service_type", "location_id", "zone", "pickup_day", "trips",
                         (earlier.cast("double") / WEEKS).alias("expected_trips"))


def peak_trips_under_way(fact: DataFrame) -> DataFrame:
    """Most trips of a service under way at one moment of each day, and the first such moment.

    A trip is under way from its pickup until just before its dropoff.  Trips
    that lack a time, or don't end after they begin, are left out.  Days on
    which no trip begins aren't listed.

    Pickups and dropoffs are first added up per moment.  Every day then starts
    with the trips still under way at midnight, known from the days' totals, so
    days are counted independently and none needs all trips of a service.
    """
    trips = fact.where("dropoff_datetime > pickup_datetime")
    change = F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))))
    moments = (trips.select("service_type", change.alias("e")).groupBy("service_type", "e.at")
               .agg(F.sum("e.change").alias("change"), F.sum("e.begun").alias("begun"))
               .withColumn("trip_day", F.col("at").cast("date")))
    before = Window.partitionBy("service_type").orderBy("trip_day").rowsBetween(Window.unboundedPreceding, -1)
    midnights = (moments.groupBy("service_type", "trip_day").agg(F.sum("change").alias("change"))
                 .select("service_type", F.col("trip_day").cast("timestamp_ntz").alias("at"),
                         F.coalesce(F.sum("change").over(before), F.lit(0)).alias("change"),
                         F.lit(0).cast("bigint").alias("begun"), "trip_day"))
    until_now = Window.partitionBy("service_type", "trip_day").orderBy("at")  # includes all changes of the same moment
    levels = moments.unionByName(midnights).withColumn("trips", F.sum("change").over(until_now))
    peak = F.min(F.struct((-F.col("trips")).alias("below"), "at"))
    return (levels.groupBy("service_type", "trip_day").agg(peak.alias("peak"), F.sum("begun").alias("begun")).where("begun > 0")
            .select("service_type", "trip_day", (-F.col("peak.below")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))
