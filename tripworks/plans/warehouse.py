"""The trip warehouse: staging, union, enrichment, dimensions, fact and revenue.

::

    raw green  -> stage_green  -+                            +-> dim_vendors
                                +-> trips_unioned -> trips_enriched -> fact_trips -+
    raw yellow -> stage_yellow -+          payment codes ^        zones ^          +-> monthly_zone_revenue

Each model is a pure function of DataFrames.  Built as one lazy plan, the
chain has two shuffles, for the deduplication and the revenue.  ``build_warehouse`` stores the
reused models so the dimensions, the report and the checks read the fact
once instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions.codes import vendor_name
from tripworks.functions.hashing import surrogate_key
from tripworks.functions.timefns import duration_minutes, month_start
from tripworks.operators.aggregates import group_measures
from tripworks.operators.joins import join_roles_left, lookup_with_default
from tripworks.operators.quality import enforce_contract
from tripworks.operators.relational import ColumnSpec, conform_columns, dev_sample, filter_not_null
from tripworks.operators.sets import union_all
from tripworks.operators.windows import dedupe_first
from tripworks.schemas import (
    DROPOFF_COL,
    FACT_CONTRACT,
    MONEY,
    MONEY_SUM,
    PICKUP_COL,
    REVENUE_SUMS,
    I,
    S,
    TS,
)

# Default development sample: January 2019 pickups.
DEV_START = dt.datetime(2019, 1, 1)
DEV_END = dt.datetime(2019, 2, 1)

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
UNKNOWN_ZONE = "Unknown Zone"
UNKNOWN_BOROUGH = "Unknown"
ACCEPTED_SERVICES = ("Green", "Yellow")


def _staging_spec(service: str, lenient: bool) -> list[ColumnSpec]:
    spec: list[ColumnSpec] = [
        ("vendor_id", "VendorID", I, lenient),
        ("rate_code_id", "RatecodeID", I, False),
        ("pickup_location_id", "PULocationID", I, False),
        ("dropoff_location_id", "DOLocationID", I, False),
        ("pickup_datetime", PICKUP_COL[service], TS, False),
        ("dropoff_datetime", DROPOFF_COL[service], TS, False),
        ("store_and_fwd_flag", "store_and_fwd_flag", S, False),
        ("passenger_count", "passenger_count", I, False),
        ("trip_distance", "trip_distance", MONEY, False),
    ]
    if service == "green":
        spec.append(("trip_type", "trip_type", I, lenient))
    spec += [
        ("fare_amount", "fare_amount", MONEY, False),
        ("extra", "extra", MONEY, False),
        ("mta_tax", "mta_tax", MONEY, False),
        ("tip_amount", "tip_amount", MONEY, False),
        ("tolls_amount", "tolls_amount", MONEY, False),
    ]
    if service == "green":
        spec.append(("ehail_fee", "ehail_fee", MONEY, False))
    spec += [
        ("improvement_surcharge", "improvement_surcharge", MONEY, False),
        ("total_amount", "total_amount", MONEY, False),
        ("payment_type", "payment_type", I, lenient),
    ]
    return spec


def stage_trips(
    raw: DataFrame,
    service: str,
    lenient: bool = False,
    target: str = "prod",
    dev_start: dt.datetime = DEV_START,
    dev_end: dt.datetime = DEV_END,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stage a raw feed: drop rows with no vendor, rename and type the trip columns.

    Identifiers and codes become int (whole-number text such as ``'2.0'`` is
    accepted, other text fails the job); with ``lenient`` the vendor, trip
    type and payment codes give NULL instead of failing, and ``'2.0'`` is not
    an integer literal.  Money and distance become ``decimal(18,3)``.  On the
    ``dev`` target only pickups in ``[dev_start, dev_end)`` are kept.  The text
    columns in ``keep`` follow the staged ones under their own names.
    """
    spec = _staging_spec(service, lenient) + [(c, c, S, False) for c in keep]
    staged = conform_columns(filter_not_null(raw, "VendorID"), spec)
    return dev_sample(staged, target, "pickup_datetime", dev_start, dev_end)


def stage_green(raw: DataFrame, lenient: bool = False, target: str = "prod") -> DataFrame:
    return stage_trips(raw, "green", lenient, target)


def stage_yellow(raw: DataFrame, target: str = "prod") -> DataFrame:
    return stage_trips(raw, "yellow", False, target)


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow staged trips in 20 aligned columns, tagged by service.

    Yellow trips carry no trip type or e-hail fee; they get street hail (1)
    and 0.000.
    """
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns({
        "trip_type": F.lit(1).cast(T.IntegerType()),
        "ehail_fee": F.lit(0).cast(MONEY),
        "service_type": F.lit("Yellow"),
    })
    return union_all([g, y.select(*g.columns)])


def trips_enriched(unioned: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Add ``trip_id`` and the payment label; keep one row per trip key.

    The trip key is (vendor, pickup second, pickup zone, service).  The row
    with the earliest dropoff wins, a NULL dropoff last; remaining ties are
    settled on the other columns so the choice is stable across runs.  A NULL
    payment code becomes 0 and an unlisted code is labelled 'Unknown'.
    """
    deduped = dedupe_first(unioned, TRIP_KEY, ["dropoff_datetime"])
    keyed = deduped.withColumn("trip_id", surrogate_key(deduped, TRIP_KEY))
    labelled = lookup_with_default(
        keyed, payment_codes, "payment_type", "payment_type", "description",
        "payment_type_description", 0, "Unknown",
    )
    return labelled.select(
        "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
        "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
        "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
        "payment_type", "payment_type_description",
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension with canonical names; placeholder text stays text."""
    return zones.select(
        F.col("locationid").cast(T.IntegerType()).alias("location_id"),
        F.col("borough").cast(T.StringType()),
        F.col("zone").cast(T.StringType()),
        F.col("service_zone").cast(T.StringType()),
    )


def fact_trips(enriched: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Trip fact: every enriched trip with borough and zone at both ends and the duration.

    Zones are left-joined, so trips with unknown locations keep NULL names.
    The result is checked against the 27-column contract.
    """
    joined = join_roles_left(
        enriched, zones_dim, "location_id",
        [("pickup_location_id", "pickup_"), ("dropoff_location_id", "dropoff_")],
        ["borough", "zone"],
    )
    with_duration = joined.withColumn(
        "trip_duration_minutes", duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )
    return enforce_contract(with_duration, FACT_CONTRACT)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendors seen in the fact, with their company names (NULL for unnamed codes)."""
    return fact.select("vendor_id").distinct().select("vendor_id", vendor_name(F.col("vendor_id")).alias("vendor_name"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: eight exact sums, trip count and two means.

    Grouping uses the zone name, so IDs sharing a name merge; a NULL zone is
    reported as 'Unknown Zone'.  The aggregation is partial per task before
    the shuffle, so a hot zone costs one row per task, not one per trip.
    """
    measured = group_measures(
        fact,
        [F.col("pickup_zone"), month_start(F.col("pickup_datetime")).alias("revenue_month"), F.col("service_type")],
        sums=REVENUE_SUMS,
        counts=["total_monthly_trips"],
        means=[("passenger_count", "avg_monthly_passenger_count"), ("trip_distance", "avg_monthly_trip_distance")],
        sum_type=MONEY_SUM,
    )
    return measured.select(
        F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        "revenue_month", "service_type",
        *[name for _, name in REVENUE_SUMS],
        "total_monthly_trips", "avg_monthly_passenger_count", "avg_monthly_trip_distance",
    )


_MEANS = (("passenger_count", "avg_monthly_passenger_count"), ("trip_distance", "avg_monthly_trip_distance"))


def zone_revenue_parts(fact: DataFrame) -> DataFrame:
    """What trips add to the monthly revenue: sums and counts per zone, month and service, which add up over batches of trips."""
    sums = [F.sum(c).cast(MONEY_SUM).alias(name) for c, name in REVENUE_SUMS]
    means = [x for c, _ in _MEANS for x in (F.sum(c).cast(MONEY_SUM).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))]
    return fact.groupBy("pickup_zone", month_start(F.col("pickup_datetime")).alias("revenue_month"), "service_type").agg(
        *sums, F.count(F.lit(1)).alias("total_monthly_trips"), *means)


def add_zone_revenue_parts(parts: DataFrame) -> DataFrame:
    """Parts of several batches added up to one row per zone, month and service."""
    keys = ["pickup_zone", "revenue_month", "service_type"]
    return parts.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in parts.schema if f.name not in keys])


def zone_revenue_of_parts(parts: DataFrame) -> DataFrame:
    """The report that :func:`monthly_zone_revenue` makes of all trips behind ``parts``, which are added up."""
    means = [F.try_divide(F.col(f"{c}_sum").cast(T.DoubleType()), F.col(f"{c}_count")).alias(name) for c, name in _MEANS]
    return parts.select(F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"), "revenue_month", "service_type",
                        *[name for _, name in REVENUE_SUMS], "total_monthly_trips", *means)


def borough_monthly_revenue(fact: DataFrame) -> DataFrame:
    """The monthly revenue measures per pickup borough, month and service.

    The same measures as :func:`monthly_zone_revenue`, one level up: summed
    over every zone of the borough, so per month and service the borough
    totals add up to the zone totals.  Trips whose pickup zone is not in the
    lookup have no borough and are reported under 'Unknown', the lookup's
    own label for unplaced zones.
    """
    measured = group_measures(
        fact.withColumn("pickup_borough", F.coalesce(F.col("pickup_borough"), F.lit(UNKNOWN_BOROUGH))),
        [F.col("pickup_borough"), month_start(F.col("pickup_datetime")).alias("revenue_month"), F.col("service_type")],
        sums=REVENUE_SUMS,
        counts=["total_monthly_trips"],
        means=[("passenger_count", "avg_monthly_passenger_count"), ("trip_distance", "avg_monthly_trip_distance")],
        sum_type=MONEY_SUM,
    )
    return measured.select(
        "pickup_borough", "revenue_month", "service_type",
        *[name for _, name in REVENUE_SUMS],
        "total_monthly_trips", "avg_monthly_passenger_count", "avg_monthly_trip_distance",
    )


def zone_pair_trip_counts(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone, dropoff zone, month and service.

    Zone names missing from the lookup read 'Unknown Zone' before grouping,
    so each pair appears once.  The grouping is partial per task, so a busy
    route costs one row per task before the shuffle.
    """
    named = fact.select(
        F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        F.coalesce(F.col("dropoff_zone"), F.lit(UNKNOWN_ZONE)).alias("dropoff_zone"),
        month_start(F.col("pickup_datetime")).alias("pickup_month"),
        "service_type", "total_amount",
    )
    return named.groupBy("pickup_zone", "dropoff_zone", "pickup_month", "service_type").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("trips"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
    )


def payment_mix_by_month(enriched: DataFrame) -> DataFrame:
    """Share of trips per payment label within each pickup month and service.

    Trips are counted per (month, service, label) with a partial aggregation;
    the share divides by the (month, service) total with a window over those
    few counted rows, never over trips.  Trips without a pickup time form
    their own NULL month.
    """
    counted = enriched.groupBy(
        month_start(F.col("pickup_datetime")).alias("pickup_month"), "service_type", "payment_type_description",
    ).agg(F.count(F.lit(1)).cast(T.LongType()).alias("trips"))
    per_month = Window.partitionBy("pickup_month", "service_type")
    return counted.withColumn("trip_share", F.col("trips") / F.sum("trips").over(per_month))


def trips_by_hour_of_day(fact: DataFrame) -> DataFrame:
    """Pickups, mean fare and mean tip per pickup hour of day (0-23) and service.

    Means are exact sums over non-NULL values divided by their count; trips
    without a pickup time form a NULL hour.  One partial aggregation: at
    most 25 hours per service leave each task.
    """
    return group_measures(
        fact,
        [F.hour(F.col("pickup_datetime")).alias("pickup_hour"), F.col("service_type")],
        counts=["pickups"],
        means=[("fare_amount", "avg_fare_amount"), ("tip_amount", "avg_tip_amount")],
    )


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Trips and revenue per service and calendar quarter, with growth over a year in percent.

    The year-ago quarter is found by its date, so a missing quarter gives NULL
    rather than the one before it.  Trips without a pickup time are left out.
    """
    quarter = F.date_trunc("quarter", F.col("pickup_datetime")).cast("date")
    now = fact.where("pickup_datetime IS NOT NULL").groupBy("service_type", quarter.alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    ago = now.select("service_type", F.add_months("quarter_start", 12).alias("quarter_start"),
                     F.col("trips").alias("trips_year_ago"), F.col("revenue").alias("revenue_year_ago"))

    def growth(name: str) -> F.Column:
        value, earlier = F.col(name).cast("double"), F.col(f"{name}_year_ago").cast("double")
        return F.when(earlier != 0, 100 * (value - earlier) / earlier).alias(f"{name}_growth_pct")

    return now.join(ago, ["service_type", "quarter_start"], "left").select(
        "service_type", "quarter_start", "trips", "trips_year_ago", growth("trips"),
        "revenue", "revenue_year_ago", growth("revenue"))


def route_travel_times(unioned: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile trip minutes per pair of locations.

    Rows equal in all columns count once; trips that lack a time or end before
    they begin are left out.  Trips are counted per pair and minute first, so
    the ranking runs over a few counts per pair, however busy the route.
    """
    minutes = duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    pair = ["pickup_location_id", "dropoff_location_id"]
    counts = (unioned.distinct().where("dropoff_datetime >= pickup_datetime")
              .groupBy(*pair, minutes.alias("minutes")).agg(F.count(F.lit(1)).alias("n")))
    within = Window.partitionBy(*pair)
    ranked = counts.withColumns({"trips": F.sum("n").over(within), "so_far": F.sum("n").over(within.orderBy("minutes"))})

    def reached(percent: int) -> F.Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("trips"), F.col("minutes"))).cast("bigint")

    times = ranked.groupBy(*pair).agg(F.max("trips").alias("trips"), reached(50).alias("median_minutes"), reached(90).alias("p90_minutes"))
    named = join_roles_left(times, zones_dim, "location_id", [(c, c.replace("location_id", "")) for c in pair], ["zone"])
    return named.select(*pair, "pickup_zone", "dropoff_zone", "trips", "median_minutes", "p90_minutes")


@dataclass
class WarehouseInputs:
    """Raw inputs of the warehouse build."""

    green: DataFrame
    yellow: DataFrame
    payment_codes: DataFrame
    zones: DataFrame


def fact_from_raw(inputs: WarehouseInputs, lenient: bool = False, target: str = "prod") -> DataFrame:
    """The fact as one lazy plan from the raw feeds."""
    unioned = trips_unioned(stage_green(inputs.green, lenient, target), stage_yellow(inputs.yellow, target))
    return fact_trips(trips_enriched(unioned, inputs.payment_codes), dim_zones(inputs.zones))
