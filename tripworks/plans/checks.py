"""The warehouse data-test suite.

Row-level tests (not-null, accepted values) on one table are folded into a
single aggregation pass per table; key tests (uniqueness, relationships,
key combinations) are grouped aggregations.  Every test reports a count of
failing rows or values, so a passing suite is all zeros.  The two
``trip_id`` uniqueness tests shuffle every trip and are off unless
``expensive`` is set.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.operators.quality import (
    check_accepted_values,
    check_freshness,
    check_relationship,
    check_unique,
    check_unique_combination,
    null_count,
)
from tripworks.operators.sets import union_all
from tripworks.plans.warehouse import ACCEPTED_SERVICES

TRIP_REQUIRED = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]
STAGING_REQUIRED = ["vendor_id", "pickup_datetime"]
REVENUE_KEY = ["pickup_zone", "revenue_month", "service_type"]


@dataclass
class BuiltWarehouse:
    """The models the data tests read."""

    stg_green: DataFrame
    stg_yellow: DataFrame
    int_trips: DataFrame
    fct_trips: DataFrame
    dim_zones: DataFrame
    dim_vendors: DataFrame
    revenue: DataFrame
    payment_codes: DataFrame


def not_null_counts(tables: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """(model, column_name, failing_rows): NULL counts, one scan per table."""
    frames = []
    for model, df in tables.items():
        agg = df.agg(*[null_count(c).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(agg.selectExpr(f"'{model}' AS model", f"stack({len(cols)}, {stack}) AS (column_name, failing_rows)"))
    return union_all(frames)


def duplicated_values(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of distinct non-NULL values of ``col`` that occur more than once."""
    return check_unique(df, col).agg(F.count(F.lit(1)).cast(T.LongType()).alias("failing_rows"))


def dimension_key_checks(b: BuiltWarehouse) -> DataFrame:
    rows = []
    for model, df, col in [
        ("dim_zones", b.dim_zones, "location_id"),
        ("dim_vendors", b.dim_vendors, "vendor_id"),
        ("payment_type_lookup", b.payment_codes, "payment_type"),
    ]:
        nn = df.agg(null_count(col).alias("failing_rows"))
        rows.append(nn.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit("not_null").alias("test"), "failing_rows"))
        rows.append(duplicated_values(df, col).select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit("unique").alias("test"), "failing_rows"))
    return union_all(rows)


def staging_not_null_checks(b: BuiltWarehouse) -> DataFrame:
    return not_null_counts({"stg_green_tripdata": b.stg_green, "stg_yellow_tripdata": b.stg_yellow}, STAGING_REQUIRED)


def trip_not_null_checks(b: BuiltWarehouse) -> DataFrame:
    return not_null_counts({"int_trips": b.int_trips, "fct_trips": b.fct_trips}, TRIP_REQUIRED)


def duplicate_trip_ids(b: BuiltWarehouse, expensive: bool = False) -> DataFrame:
    """(model, trip_id, occurrences) for repeated trip IDs; empty unless ``expensive``."""
    frames = [
        check_unique(df, "trip_id").select(F.lit(model).alias("model"), "trip_id", "occurrences")
        for model, df in [("int_trips", b.int_trips), ("fct_trips", b.fct_trips)]
    ]
    out = union_all(frames)
    return out if expensive else out.limit(0)


def unexpected_service_types(b: BuiltWarehouse) -> DataFrame:
    frames = [
        check_accepted_values(df, "service_type", ACCEPTED_SERVICES).select(F.lit(model).alias("model"), "service_type", "occurrences")
        for model, df in [("int_trips", b.int_trips), ("fct_trips", b.fct_trips), ("fct_monthly_zone_revenue", b.revenue)]
    ]
    return union_all(frames)


def fact_orphan_locations(b: BuiltWarehouse) -> DataFrame:
    frames = [
        check_relationship(b.fct_trips, col, b.dim_zones, "location_id").select(
            F.lit(col).alias("column_name"), F.col(col).alias("location_id"), "occurrences")
        for col in ["pickup_location_id", "dropoff_location_id"]
    ]
    return union_all(frames)


def revenue_key_duplicates(b: BuiltWarehouse) -> DataFrame:
    return check_unique_combination(b.revenue, REVENUE_KEY)


# Documented codes of the trip records.
TRIP_DOMAINS = {"vendor_id": [1, 2, 4], "rate_code_id": [1, 2, 3, 4, 5, 6], "store_and_fwd_flag": ["Y", "N"], "trip_type": [1, 2]}


def broken_columns(trips: DataFrame, zones: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """``trips`` with ``broken_columns``, the names of columns whose value is outside its domain.

    Locations and payment types must be in their lookups.  NULL passes, except
    in the pickup time and the total amount.
    """
    def known(df: DataFrame, lookup: DataFrame, key: str, columns: list[str]) -> DataFrame:
        for c in columns:
            keys = lookup.select(F.col(key).alias(f"__{c}")).distinct()
            df = df.join(keys, df[c] == keys[f"__{c}"], "left")
        return df

    looked_up = ["pickup_location_id", "dropoff_location_id", "payment_type"]
    checked = known(known(trips, zones, "locationid", looked_up[:2]), payment_codes, "payment_type", looked_up[2:])
    broken = {c: ~F.col(c).isin(values) for c, values in TRIP_DOMAINS.items()}
    broken |= {c: F.col(c).isNotNull() & F.col(f"__{c}").isNull() for c in looked_up}
    broken |= {c: F.col(c).isNull() for c in ("pickup_datetime", "total_amount")}
    names = F.array_compact(F.array(*[F.when(broken[c], F.lit(c)) for c in trips.columns if c in broken]))
    return checked.select(*trips.columns, names.alias("broken_columns"))


def revenue_reconciliation(b: BuiltWarehouse) -> DataFrame:
    """Per service: fact totals and trip counts against the monthly revenue rows."""
    fact = b.fct_trips.groupBy("service_type").agg(
        F.sum("total_amount").cast(T.DecimalType(38, 3)).alias("fact_total_amount"),
        F.count(F.lit(1)).cast(T.LongType()).alias("fact_trips"),
    )
    rev = b.revenue.groupBy("service_type").agg(
        F.sum("revenue_monthly_total_amount").cast(T.DecimalType(38, 3)).alias("revenue_total_amount"),
        F.sum("total_monthly_trips").cast(T.LongType()).alias("revenue_trips"),
    )
    joined = fact.join(rev, "service_type", "left")
    matched = F.coalesce(
        F.col("fact_total_amount").eqNullSafe(F.col("revenue_total_amount")) & (F.col("fact_trips") == F.col("revenue_trips")),
        F.lit(False),
    )
    return joined.select("service_type", "fact_total_amount", "revenue_total_amount", "fact_trips", "revenue_trips", matched.alias("matched"))


def source_freshness(sources: dict[str, tuple[DataFrame, str]], as_of: dt.datetime,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """(source, max_loaded_at, age_hours, status) per raw source."""
    return union_all([
        check_freshness(df, ts, as_of, name, warn_hours, error_hours) for name, (df, ts) in sources.items()
    ])


def row_tests(model: str, df: DataFrame, required: list[str]) -> DataFrame:
    """Not-null tests of ``required`` and the service-type test of one table, in one pass over it."""
    failing = {("not_null", c): F.count_if(F.col(c).isNull()) for c in required}
    failing["accepted_values", "service_type"] = F.count_if(~F.col("service_type").isin(*ACCEPTED_SERVICES))
    one = df.agg(F.array(*[F.struct(F.lit(test).alias("test"), F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                    n.alias("failing_rows")) for (test, c), n in failing.items()]).alias("tests"))
    return one.select(F.inline("tests"))


def run_checks(b: BuiltWarehouse, expensive: bool = False) -> DataFrame:
    """Every data test as (test, model, column_name, failing_rows, status)."""
    def tagged(df: DataFrame, test: str) -> DataFrame:
        return df.select(F.lit(test).alias("test"), "model", "column_name", F.col("failing_rows").cast(T.LongType()))

    def counted(df: DataFrame, test: str, model: str, column: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast(T.LongType()).alias("failing_rows")).select(
            F.lit(test).alias("test"), F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failing_rows")

    revenue_required = [*REVENUE_KEY, "revenue_monthly_total_amount", "total_monthly_trips"]
    parts = [
        tagged(staging_not_null_checks(b), "not_null"),
        row_tests("int_trips", b.int_trips, TRIP_REQUIRED),
        row_tests("fct_trips", b.fct_trips, TRIP_REQUIRED),
        row_tests("fct_monthly_zone_revenue", b.revenue, revenue_required),
        dimension_key_checks(b).select("test", "model", "column_name", "failing_rows"),
    ]
    for col in ["pickup_location_id", "dropoff_location_id"]:
        parts.append(counted(check_relationship(b.fct_trips, col, b.dim_zones, "location_id"), "relationships", "fct_trips", col))
    parts.append(counted(revenue_key_duplicates(b), "unique_combination_of_columns", "fct_monthly_zone_revenue", ",".join(REVENUE_KEY)))
    if expensive:
        for model, df in [("int_trips", b.int_trips), ("fct_trips", b.fct_trips)]:
            parts.append(counted(check_unique(df, "trip_id"), "unique", model, "trip_id"))
    out = union_all(parts)
    return out.withColumn("status", F.when(F.col("failing_rows") == 0, F.lit("pass")).otherwise(F.lit("fail")))
