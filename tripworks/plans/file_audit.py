"""What became of each monthly file: its rows on their way to the trip fact, and the values that it brought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.operators.windows import dedupe_first
from tripworks.plans.warehouse import TRIP_KEY, stage_trips, trips_unioned
from tripworks.schemas import MONEY, MONEY_SUM

FILE_KEY = ["service_type", "source_file"]


def trace_rows(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per file: rows and money landed, without a vendor, and in the trip fact; and rows repeated in it or superseded.

    ``rows_landed`` is the sum of the other four counts.  A trip reported in
    several files with the same earliest dropoff counts for the first of them.

    Equal rows of a file are merged before trips are compared, and each task
    passes on one report per trip only, so neither a trip reported very often
    nor the many trips without a pickup time end up in one task.
    """
    raw = reduce(DataFrame.unionByName, [
        rows.select(F.lit(service).alias("service_type"), "source_file", F.col("VendorID").isNull().alias("no_vendor"),
                    F.col("total_amount").cast(MONEY).alias("amount"))
        for service, rows in (("Green", green), ("Yellow", yellow))])

    def money(amount: F.Column, name: str) -> F.Column:
        return F.sum(amount).cast(MONEY_SUM).alias(name)

    landed = raw.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("rows_landed"), F.count_if("no_vendor").alias("rows_without_vendor"),
        money(F.col("amount"), "amount_landed"), money(F.when(F.col("no_vendor"), F.col("amount")), "amount_without_vendor"))
    reports = trips_unioned(stage_trips(green, "green", keep=["source_file"]), stage_trips(yellow, "yellow", keep=["source_file"])).distinct()
    different = reports.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("different"))
    kept = dedupe_first(reports, TRIP_KEY, ["dropoff_datetime", "source_file"]).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("kept"), money(F.col("total_amount"), "amount_in_fact"))
    counts = landed.join(different, FILE_KEY, "left").join(kept, FILE_KEY, "left").fillna(0, ["different", "kept"])
    return counts.select(
        *FILE_KEY, "rows_landed", "rows_without_vendor",
        (F.col("rows_landed") - F.col("rows_without_vendor") - F.col("different")).alias("rows_repeated"),
        (F.col("different") - F.col("kept")).alias("rows_superseded"), F.col("kept").alias("rows_in_fact"),
        "amount_landed", "amount_without_vendor", "amount_in_fact")


def _as_text(field: T.StructField) -> F.Column:
    """A value as text that differs exactly where values do; -0.0 equals 0.0."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return value.cast("string").alias(field.name)


def profile_files(rows: DataFrame, service_type: str) -> DataFrame:
    """Per file and column: rows, NULLs, different values, and how many values no earlier file had in that column.

    Files are taken in name order.  All columns are counted in one scan.  Each
    task adds up equal values first, so a frequent value costs one row per task;
    what is compared across files is one row per file and value.
    """
    columns = [f for f in rows.schema if f.name != "source_file"]
    values = rows.select("source_file", *map(_as_text, columns)).unpivot(
        ["source_file"], [f"`{f.name}`" for f in columns], "column_name", "value")
    counted = values.groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    first_file = F.min("source_file").over(Window.partitionBy("column_name", "value"))
    seen = counted.withColumn("is_new", F.col("value").isNotNull() & (F.col("source_file") == first_file))

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("bigint"))

    return seen.groupBy(F.lit(service_type).alias("service_type"), "source_file", "column_name").agg(
        F.sum("n").alias("row_count"), rows_where(F.col("value").isNull()).alias("null_rows"),
        F.count("value").alias("distinct_values"), F.count_if("is_new").alias("new_values"),
        rows_where(F.col("is_new")).alias("rows_with_new_values"))
