"""Named reports over the raw trip feeds and the zone lookup.

Dates, thresholds and zone choices are parameters.  Every report is a single
lazy plan: filters and projections reach the Parquet scan, and "the top row" is a ``TakeOrderedAndProject``
so each task keeps only its own best candidate.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions.casts import whole_number_or_null
from tripworks.functions.timefns import day_of
from tripworks.operators.aggregates import approx_count_distinct, count_distinct, count_rows
from tripworks.operators.ordering import top_k
from tripworks.operators.relational import filter_time_range, time_range


def short_trip_count(trips: DataFrame, start: Any, end: Any, miles: float = 1.0,
                     ts: str = "lpep_pickup_datetime", name: str = "trips_le_1mi") -> DataFrame:
    """Trips picked up in ``[start, end)`` with distance at most ``miles``."""
    return count_rows(filter_time_range(trips, ts, start, end).where(F.col("trip_distance") <= miles), name)


def longest_trip_day(trips: DataFrame, cap: float = 100.0, ts: str = "lpep_pickup_datetime") -> DataFrame:
    """The pickup day whose longest trip under ``cap`` miles is the longest of all days.

    A NULL pickup forms its own day.  Ties go to the earliest day.
    """
    per_day = (
        trips.where(F.col("trip_distance") < cap)
        .groupBy(day_of(F.col(ts)).alias("pickup_day"))
        .agg(F.max("trip_distance").alias("max_trip_distance"))
    )
    return top_k(per_day, [F.col("max_trip_distance").desc(), F.col("pickup_day").asc_nulls_last()])


def _zone_key(col: str) -> F.Column:
    return whole_number_or_null(F.col(col))


def top_pickup_zone(trips: DataFrame, zones: DataFrame, day: dt.date,
                    ts: str = "lpep_pickup_datetime") -> DataFrame:
    """The pickup zone with the largest summed total amount on ``day``.

    Trips whose pickup ID has no zone drop out; IDs sharing a zone name merge.
    """
    start = dt.datetime.combine(day, dt.time())
    on_day = filter_time_range(trips, ts, start, start + dt.timedelta(days=1))
    z = zones.select(F.col("locationid").alias("__loc"), F.col("zone").alias("pickup_zone"))
    joined = on_day.join(z, _zone_key("PULocationID") == F.col("__loc"), "inner")
    sums = joined.groupBy("pickup_zone").agg(F.sum("total_amount").alias("total_amount_sum"))
    return top_k(sums, [F.col("total_amount_sum").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()])


def top_tip_dropoff_zone(trips: DataFrame, zones: DataFrame, start: Any, end: Any,
                         pickup_zone: str | None = None, pickup_location_id: int | None = None,
                         ts: str = "lpep_pickup_datetime") -> DataFrame:
    """For pickups in one zone during ``[start, end)``, the dropoff zone that
    received the largest single tip.

    The pickup zone is given by name, or as the name of ``pickup_location_id``;
    every location carrying that name counts.  Both ends must match a zone.  A
    dropoff zone whose tips are all NULL ranks first, as NULL sorts first in
    descending order.
    """
    z = zones.select("locationid", "zone")
    if pickup_zone is not None:
        names = z.where(F.col("zone") == pickup_zone).select("zone")
    else:
        names = z.where(F.col("locationid") == pickup_location_id).select("zone")
    pu = z.join(names.distinct(), "zone", "left_semi").select(F.col("locationid").alias("__pu"))
    do = z.select(F.col("locationid").alias("__do"), F.col("zone").alias("dropoff_zone"))
    in_range = filter_time_range(trips, ts, start, end)
    joined = (
        in_range.join(pu, _zone_key("PULocationID") == F.col("__pu"), "inner")
        .join(do, _zone_key("DOLocationID") == F.col("__do"), "inner")
    )
    tips = joined.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return top_k(tips, [F.col("max_tip").desc_nulls_first(), F.col("dropoff_zone").asc_nulls_last()])


def record_count(trips: DataFrame) -> DataFrame:
    return count_rows(trips, "records")


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    return count_distinct(trips, "PULocationID", "distinct_pu_location_ids")


def approx_distinct_pickup_locations(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct count: one small HyperLogLog++ state per task, merged once."""
    return approx_count_distinct(trips, "PULocationID", "approx_distinct_pu_location_ids", rsd)


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Rows with a fare of exactly zero; -0.0 counts, NULL does not."""
    return count_rows(trips.where(F.col("fare_amount") == 0.0), "records_with_zero_fare")


def vendors_in_range(trips: DataFrame, start: Any, end: Any, ts: str = "tpep_dropoff_datetime") -> DataFrame:
    """Distinct stored vendor text among trips with ``ts`` in ``[start, end)``; NULL is one value."""
    return filter_time_range(trips, ts, start, end).select("VendorID").distinct()


def count_matching(df: DataFrame, predicate: F.Column, name: str) -> DataFrame:
    return df.agg(F.count_if(predicate).cast(T.LongType()).alias(name))


def monthly_file_row_counts(raw: DataFrame, service: str, year: int, source_file: str = "source_file") -> DataFrame:
    """(month, rows) for the twelve monthly files of ``year``, 0 for a file with no
    rows, then a total row with month NULL.  Rows count by file, not by pickup."""
    months = raw.sparkSession.range(1, 13).select(F.col("id").cast(T.IntegerType()).alias("month"))
    prefix = f"{service}_tripdata_{year:04d}-"
    counted = (
        raw.where(F.col(source_file).startswith(prefix))
        .groupBy(F.regexp_extract(F.col(source_file), r"-([0-9]{2})\.", 1).cast(T.IntegerType()).alias("month"))
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"))
    )
    per_month = months.join(counted, "month", "left").select("month", F.coalesce("rows", F.lit(0)).cast(T.LongType()).alias("rows"))
    total = per_month.agg(F.lit(None).cast(T.IntegerType()).alias("month"), F.sum("rows").cast(T.LongType()).alias("rows"))
    return per_month.unionByName(total)
