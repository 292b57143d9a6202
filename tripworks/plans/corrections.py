"""Monthly files that come again with corrections: each replaces its earlier version in the stored tables.

Raw rows are kept by file, the trip fact and the revenue report by month.  Only
the months in which the old or the new version of a file has pickups are built
anew.  A trip's key holds its pickup time, so trips of other months aren't
affected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.plans import warehouse as wh
from tripworks.schemas import MONEY_SUM, PICKUP_COL
from tripworks.sinks.months import in_months, months_of, replace_months
from tripworks.sinks.tables import EntryLog, Warehouse

FILE_FOLDER = "stored_file"
FACT, REVENUE = "fct_trips", "fct_monthly_zone_revenue"


def replace_files(w: Warehouse, name: str, rows: DataFrame, files: Iterable[str]) -> DataFrame:
    """Replace the rows of ``files`` in a raw table by ``rows``; those of other files stay where they are."""
    by_file = rows.withColumn(FILE_FOLDER, F.col("source_file"))
    path = w.write(by_file, name, [FILE_FOLDER])
    written = {r[0] for r in w.spark.read.schema(by_file.schema).parquet(path).select(FILE_FOLDER).distinct().collect()}
    gone = {f"{FILE_FOLDER}={file}" for file in {*files, *written}}
    kept = [p for p in w.current_paths(name) if p.rsplit("/", 1)[1] not in gone]
    folders = kept + [f"{path}/{FILE_FOLDER}={file}" for file in sorted(written)]
    return w.publish(name, folders) if folders else w.replace(rows, name)


def build_months(w: Warehouse, codes: DataFrame, zones: DataFrame, months: Iterable[dt.date | None] | None = None) -> DataFrame:
    """Build the fact and the revenue of ``months`` (default: all) from the stored raw tables; returns the revenue."""
    def chosen(rows: DataFrame, ts: str) -> DataFrame:
        return rows if months is None else rows.where(in_months(ts, months))

    green, yellow = (chosen(w.table(f"{service}_tripdata"), PICKUP_COL[service]) for service in ("green", "yellow"))
    fact = wh.fact_from_raw(wh.WarehouseInputs(green=green, yellow=yellow, payment_codes=codes, zones=zones))
    stored = replace_months(w, FACT, fact, "pickup_datetime", months)
    return replace_months(w, REVENUE, wh.monthly_zone_revenue(chosen(stored, "pickup_datetime")), "revenue_month", months)


def land_files(w: Warehouse, landed: Mapping[str, tuple[DataFrame, Iterable[str]]], codes: DataFrame, zones: DataFrame) -> DataFrame:
    """Land new or corrected files and bring the fact and the revenue report up to date; returns the report.

    ``landed`` gives per service the rows, with their ``source_file``, and the
    names of the files, as a corrected file may have no rows left.  The months
    to build are noted before any row is replaced, so landing the files again
    after a stop makes up for what was left undone.
    """
    notes = EntryLog(w.spark, f"{w.root}/{w.schema}/_landing")
    entries = notes.entries()
    undone = entries[-1]["months"] if entries else []
    months = {m and dt.date.fromisoformat(m) for m in undone}
    for service, (rows, files) in landed.items():
        name, ts = f"{service}_tripdata", PICKUP_COL[service]
        months |= months_of(rows, ts)
        if w.exists(name):
            months |= months_of(w.table(name).where(F.col("source_file").isin(*files)), ts)
    notes.add(months=[m and m.isoformat() for m in months])
    for service, (rows, files) in landed.items():
        replace_files(w, f"{service}_tripdata", rows, files)
    revenue = build_months(w, codes, zones, months)
    notes.add(months=[])
    return revenue


def compare_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and revenue per service and month in two versions of the revenue report."""
    both = before.withColumn("version", F.lit("before")).unionByName(after.withColumn("version", F.lit("after")))

    def of(version: str, column: str) -> F.Column:
        return F.sum(F.when(F.col("version") == version, F.col(column)))

    return both.groupBy("service_type", "revenue_month").agg(
        *[F.coalesce(of(v, "total_monthly_trips"), F.lit(0).cast("bigint")).alias(f"trips_{v}") for v in ("before", "after")],
        *[of(v, "revenue_monthly_total_amount").cast(MONEY_SUM).alias(f"revenue_{v}") for v in ("before", "after")])
