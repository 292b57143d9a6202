"""Fare estimates at pickup, learned from past trips.

A fare is taken to be a base plus an amount per mile.  Both are fitted per
service, rate code and pickup location.  Where too few trips were seen, those of
the rate code decide, then those of all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = (["service_type", "rate_code_id", "pickup_location_id"], ["service_type", "rate_code_id"], [])
MIN_TRIPS = 50  # trips that a group needs for a fit of its own
MAX_MILES = 100  # longer distances are taken for errors of the meter


def learn_fares(trips: DataFrame) -> DataFrame:
    """Base fare, fare per mile and mean fare for each group of trips; one row per group, so it stays small.

    Reversed and free trips, and distances that can't be right, are left out.
    ``level`` tells which of ``GROUPS`` a row belongs to.
    """
    fare, miles = F.col("fare_amount").cast("double"), F.col("trip_distance").cast("double")
    usable = trips.where((fare > 0) & (miles > 0) & (miles < MAX_MILES))
    full = GROUPS[0]
    level = {2 ** (len(full) - len(g)) - 1: i for i, g in enumerate(GROUPS)}  # by the bits of columns rolled up
    fits = usable.rollup(*full).agg(
        F.grouping_id().alias("rolled_up"), F.count(F.lit(1)).alias("trips"), F.avg(fare).alias("mean_fare"),
        F.regr_slope(fare, miles).alias("per_mile"), F.regr_intercept(fare, miles).alias("base"))
    numbered = fits.withColumn("level", F.create_map(*[F.lit(x) for pair in level.items() for x in pair])[F.col("rolled_up").cast("int")])
    return numbered.where(F.col("level").isNotNull() & ((F.col("trips") >= MIN_TRIPS) | (F.col("level") == len(GROUPS) - 1))).drop("rolled_up")


def estimate_fares(trips: DataFrame, learned: DataFrame) -> DataFrame:
    """(trip_id, fare_amount, estimated_fare) for each trip, from what is known when it begins.

    Give ``learned`` as a stored table: Spark then sees that it is small, and
    trips aren't shuffled.  A trip without a distance gets its group's mean
    fare.  If nothing was learned, estimates are 0.
    """
    miles = F.least(F.greatest(F.col("trip_distance").cast("double"), F.lit(0.0)), F.lit(float(MAX_MILES)))
    estimates = []
    for i, group in enumerate(GROUPS):
        fit = learned.where(F.col("level") == i).select(*[F.col(c).alias(f"{c}_{i}") for c in group],
                                                       F.struct("base", "per_mile", "mean_fare").alias(f"fit_{i}"))
        same = F.lit(True)
        for c in group:
            same = same & F.col(c).eqNullSafe(F.col(f"{c}_{i}"))
        trips = trips.join(fit, same, "left")
        fitted = F.col(f"fit_{i}")
        estimates.append(F.when(miles.isNotNull(), fitted["base"] + fitted["per_mile"] * miles))
        estimates.append(fitted["mean_fare"])
    return trips.select("trip_id", "fare_amount", F.coalesce(*estimates, F.lit(0.0)).alias("estimated_fare"))
