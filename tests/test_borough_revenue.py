"""Borough revenue is the zone revenue rolled up: per month and service the
totals and trip counts agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripworks import jobs


def _per_month(df):
    return {
        (r.revenue_month, r.service_type): (r.total, r.trips)
        for r in df.groupBy("revenue_month", "service_type").agg(
            F.sum("revenue_monthly_total_amount").alias("total"), F.sum("total_monthly_trips").alias("trips")
        ).collect()
    }


def test_boroughs_add_up_to_zones(spark, odd_dir):
    boroughs = jobs.borough_monthly_revenue(spark, odd_dir)
    zones = jobs.monthly_zone_revenue(spark, odd_dir)
    assert _per_month(boroughs) == _per_month(zones)
    keys = boroughs.groupBy("pickup_borough", "revenue_month", "service_type").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert boroughs.where(F.col("pickup_borough").isNull()).count() == 0
