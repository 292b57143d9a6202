"""The recurring warehouse run over a landing folder and stored tables.

A run adds the monthly CSV files that the raw tables don't hold yet, rebuilds
the trips of the months that new files touch, refreshes the stored fact with
later trips, adds these to the monthly revenue, and tests the result.  Months
without news are neither read nor written, other than by the tests.  All tables
stay under one root, so the next run goes on from there.

What a derived table is made of is recorded with it, in one entry.  A run that
was stopped is made up for by the next one, and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.plans import checks, incremental
from tripworks.plans import warehouse as wh
from tripworks.schemas import PICKUP_COL, RAW_FIELDS, struct
from tripworks.sinks.months import in_months, months_of, replace_months
from tripworks.sinks.tables import EntryLog, Warehouse
from tripworks.sources.catalog import list_files
from tripworks.sources.files import scan_csv_typed

ZONES_SCHEMA = "locationid int, borough string, zone string, service_zone string"
PAYMENT_CODES_SCHEMA = "payment_type int, description string"
PICKUP = "pickup_datetime"


def add_new_months(w: Warehouse, landing: str, service: str) -> DataFrame:
    """Add the landed files of ``service`` that its raw table lacks, all in one step; returns the table."""
    name, schema = f"{service}_tripdata", struct(RAW_FIELDS[service])
    read = EntryLog(w.spark, f"{w.root}/{w.schema}/_read/{name}")  # files without rows leave no other trace
    noted = held = {file for entry in read.entries() for file in entry["files"]}
    landed = {r["file_name"]: r["path"] for r in list_files(w.spark, landing, f"{service}_tripdata_*.csv*").collect()}
    if held >= landed.keys() and w.exists(name):
        return w.table(name)
    if w.exists(name):  # a stopped run may have added files without noting them
        held = held | {r[0] for r in w.table(name).select("source_file").distinct().collect()}
    new = sorted(landed.keys() - held)
    rows = scan_csv_typed(w.spark, [landed[n] for n in new], schema) if new else w.spark.createDataFrame([], schema)
    named = rows.withColumn("source_file", F.col("_metadata.file_name") if new else F.lit(""))
    table = w.append(named, name)
    read.add(files=sorted(landed.keys() - noted))
    return table


def keep_lookup(w: Warehouse, rows: DataFrame, name: str) -> tuple[DataFrame, bool]:
    """Store a lookup unless the stored one is the same; returns it and whether it changed."""
    def content(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())

    if w.exists(name) and content(w.table(name)) == content(rows):
        return w.register(name, *w.current_paths(name)), False
    return w.replace(rows, name), True


def refresh_trips(w: Warehouse, raw: dict[str, DataFrame], codes: DataFrame, codes_changed: bool) -> DataFrame:
    """Bring the enriched trips up to date by rebuilding only the pickup months found in files they aren't made of yet.

    A trip's key holds its pickup time, so trips of different months never
    compete.  New payment labels concern all months.
    """
    made = EntryLog(w.spark, f"{w.root}/{w.schema}/_made_of/int_trips")
    entries = made.entries()
    used = set(entries[-1]["paths"]) if entries and w.exists("int_trips") else set()
    paths = {service: w.current_paths(f"{service}_tripdata") for service in raw}
    fresh = {service: [p for p in own if p not in used] for service, own in paths.items()}
    if not codes_changed and not any(fresh.values()):
        return w.register("int_trips", *w.current_paths("int_trips"))
    months = None
    if used and not codes_changed:
        months = set().union(*(months_of(w.spark.read.schema(raw[s].schema).parquet(*own), PICKUP_COL[s]) for s, own in fresh.items() if own))
        raw = {service: rows.where(in_months(PICKUP_COL[service], months)) for service, rows in raw.items()}
    trips = wh.trips_enriched(wh.trips_unioned(wh.stage_green(raw["green"]), wh.stage_yellow(raw["yellow"])), codes)
    table = replace_months(w, "int_trips", trips, PICKUP, months)
    made.add(paths=[p for own in paths.values() for p in own])
    return table


def refresh_revenue(w: Warehouse, fact: str = "fct_trips", name: str = "fct_monthly_zone_revenue") -> DataFrame:
    """Add the fact's new trips to the monthly revenue, from stored sums and counts of the others.

    If stored trips have changed, everything is added up anew.
    """
    summed = EntryLog(w.spark, f"{w.root}/{w.schema}/_made_of/{name}")
    entries, paths = summed.entries(), w.current_paths(fact)
    before = entries[-1] if entries and w.exists(name) and set(entries[-1]["paths"]) <= set(paths) else {"paths": [], "parts": None}
    new = [p for p in paths if p not in set(before["paths"])]
    if not new:
        return w.register(name, *w.current_paths(name))
    parts = wh.zone_revenue_parts(w.spark.read.schema(w.table(fact).schema).parquet(*new))
    if before["parts"]:
        parts = wh.add_zone_revenue_parts(parts.union(w.spark.read.schema(parts.schema).parquet(before["parts"])))
    stored = w.write(parts, f"{name}_parts")
    revenue = w.replace(wh.zone_revenue_of_parts(w.spark.read.schema(parts.schema).parquet(stored)), name)
    summed.add(paths=paths, parts=stored)
    return revenue


def refresh_warehouse(spark: SparkSession, landing: str, root: str, schema: str = "prod") -> DataFrame:
    """One run; returns the stored monthly revenue.

    ``landing`` holds monthly trip files and the lookups ``taxi_zones.csv`` and
    ``payment_codes.csv``.  A run without new files changes no rows.  Zone
    names of trips already in the fact stay as they were.
    """
    w = Warehouse(spark, root, schema)
    raw = {service: add_new_months(w, landing, service) for service in ("green", "yellow")}
    zones, _ = keep_lookup(w, scan_csv_typed(spark, f"{landing}/taxi_zones.csv", ZONES_SCHEMA), "taxi_zone_lookup")
    codes, codes_changed = keep_lookup(w, scan_csv_typed(spark, f"{landing}/payment_codes.csv", PAYMENT_CODES_SCHEMA), "payment_type_lookup")
    zones_dim, _ = keep_lookup(w, wh.dim_zones(zones), "dim_zones")
    trips = refresh_trips(w, raw, codes, codes_changed)
    fact = incremental.refresh_fact(w, "fct_trips", wh.fact_trips(trips, zones_dim))
    vendors, _ = keep_lookup(w, wh.dim_vendors(fact), "dim_vendors")
    revenue = refresh_revenue(w)
    built = checks.BuiltWarehouse(stg_green=wh.stage_green(raw["green"]), stg_yellow=wh.stage_yellow(raw["yellow"]), int_trips=trips, fct_trips=fact,
                                  dim_zones=zones_dim, dim_vendors=vendors, revenue=revenue, payment_codes=codes)
    w.replace(checks.run_checks(built), "data_test_results")
    return revenue
