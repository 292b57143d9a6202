"""Published jobs: one function per job, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the landed tables (see
``tripworks.sources.tables``).  Jobs that store tables write them below a
fresh folder under the session's shared storage root and return what they
stored, read back.  Parameters default to the values the jobs are usually
run with; the underlying plan functions take them as arguments.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.operators.ordering import preview
from tripworks.operators.relational import filter_time_range, project
from tripworks.plans import checks, demand, fares, file_audit, incremental, loader, raw_tables, reports, rides
from tripworks.plans import warehouse as wh
from tripworks.plans.checks import BuiltWarehouse
from tripworks.plans.feed import follow_feed
from tripworks.session import configure, new_run_dir
from tripworks.sinks import jdbc
from tripworks.sinks.layout import read_partitioned, read_partitioned_range, write_partitioned_clustered
from tripworks.sinks.months import replace_months
from tripworks.sinks.tables import Warehouse
from tripworks.sources import catalog, files
from tripworks.sources.pages import fetch_pages
from tripworks.sources.tables import read_feed, read_table, table_path

# Names of the stored warehouse tables and views.
STG_GREEN = "stg_green_tripdata"
STG_YELLOW = "stg_yellow_tripdata"
INT_UNIONED = "int_trips_unioned"
INT_TRIPS = "int_trips"
DIM_ZONES = "dim_zones"
FCT_TRIPS = "fct_trips"
DIM_VENDORS = "dim_vendors"
FCT_REVENUE = "fct_monthly_zone_revenue"

# Schema of jobs that store a fact of some months only, apart from the production tables.
EXAMPLES = "examples"


def warehouse_inputs(spark: SparkSession, data_dir: str) -> wh.WarehouseInputs:
    configure(spark)
    return wh.WarehouseInputs(
        green=read_feed(spark, data_dir, "green"),
        yellow=read_feed(spark, data_dir, "yellow"),
        payment_codes=read_table(spark, data_dir, "payment_codes"),
        zones=read_table(spark, data_dir, "taxi_zones"),
    )


def open_warehouse(spark: SparkSession, label: str, schema: str = "prod") -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label), schema)


# --- staging ---------------------------------------------------------------

def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_tripdata``."""
    inputs = warehouse_inputs(spark, data_dir)
    wh.stage_yellow(inputs.yellow).createOrReplaceTempView(STG_YELLOW)
    return spark.table(STG_YELLOW)


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_tripdata``."""
    inputs = warehouse_inputs(spark, data_dir)
    wh.stage_green(inputs.green).createOrReplaceTempView(STG_GREEN)
    return spark.table(STG_GREEN)


def stage_green_trips_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging with lenient vendor, trip-type and payment casts."""
    inputs = warehouse_inputs(spark, data_dir)
    return wh.stage_green(inputs.green, lenient=True)


def stage_yellow_trips_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow staging on the development target: January 2019 pickups only."""
    inputs = warehouse_inputs(spark, data_dir)
    return wh.stage_yellow(inputs.yellow, target="dev")


# --- models ----------------------------------------------------------------

def _unioned(inputs: wh.WarehouseInputs) -> DataFrame:
    return wh.trips_unioned(wh.stage_green(inputs.green), wh.stage_yellow(inputs.yellow))


def trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = warehouse_inputs(spark, data_dir)
    return open_warehouse(spark, "trips-unioned").replace(_unioned(inputs), INT_UNIONED)


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = warehouse_inputs(spark, data_dir)
    enriched = wh.trips_enriched(_unioned(inputs), inputs.payment_codes)
    return open_warehouse(spark, "trips-enriched").replace(enriched, INT_TRIPS)


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = warehouse_inputs(spark, data_dir)
    return open_warehouse(spark, "dim-zones").replace(wh.dim_zones(inputs.zones), DIM_ZONES)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = warehouse_inputs(spark, data_dir)
    return open_warehouse(spark, "fact-trips").replace(wh.fact_from_raw(inputs), FCT_TRIPS)


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = warehouse_inputs(spark, data_dir)
    return open_warehouse(spark, "dim-vendors").replace(wh.dim_vendors(wh.fact_from_raw(inputs)), DIM_VENDORS)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone and service, stored as ``fct_monthly_zone_revenue``."""
    inputs = warehouse_inputs(spark, data_dir)
    revenue = wh.monthly_zone_revenue(wh.fact_from_raw(inputs))
    return open_warehouse(spark, "monthly-revenue").replace(revenue, FCT_REVENUE)


def borough_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup borough and service, stored as ``fct_monthly_borough_revenue``."""
    inputs = warehouse_inputs(spark, data_dir)
    revenue = wh.borough_monthly_revenue(wh.fact_from_raw(inputs))
    return open_warehouse(spark, "borough-revenue").replace(revenue, "fct_monthly_borough_revenue")


def zone_pair_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup and dropoff zone pair, month and service."""
    return wh.zone_pair_trip_counts(wh.fact_from_raw(warehouse_inputs(spark, data_dir)))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per payment label per pickup month and service, from the enriched trips."""
    inputs = warehouse_inputs(spark, data_dir)
    return wh.payment_mix_by_month(wh.trips_enriched(_unioned(inputs), inputs.payment_codes))


def trips_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand profile: pickups, mean fare and mean tip per pickup hour and service."""
    return wh.trips_by_hour_of_day(wh.fact_from_raw(warehouse_inputs(spark, data_dir)))


def daily_zone_demand(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2019, 1, 1), last: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Daily pickups per service and zone, idle days included, against the same weekday of the four weeks before."""
    inputs = warehouse_inputs(spark, data_dir)
    return demand.daily_zone_demand(wh.fact_from_raw(inputs), wh.dim_zones(inputs.zones), first, last)


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one moment, per service and day: how many cabs are needed."""
    return demand.peak_trips_under_way(wh.fact_from_raw(warehouse_inputs(spark, data_dir)))


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per service and quarter, against the same quarter a year earlier."""
    return wh.quarterly_revenue_growth(wh.fact_from_raw(warehouse_inputs(spark, data_dir)))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile travel minutes between each pair of locations."""
    inputs = warehouse_inputs(spark, data_dir)
    return wh.route_travel_times(_unioned(inputs), wh.dim_zones(inputs.zones))


def trace_rows_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows, and how much money, of each monthly file reach the trip fact, and where the rest goes."""
    inputs = warehouse_inputs(spark, data_dir)
    return file_audit.trace_rows(inputs.green, inputs.yellow)


def profile_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every monthly file, with the values that no earlier file had: changed formats and new codes show there."""
    inputs = warehouse_inputs(spark, data_dir)
    return file_audit.profile_files(inputs.green, "Green").unionByName(file_audit.profile_files(inputs.yellow, "Yellow"))


def estimate_fares(spark: SparkSession, data_dir: str, learn_from: int = 2019, estimate: int = 2020) -> DataFrame:
    """Upfront fares for the trips of one year, learned from those of another."""
    w = open_warehouse(spark, "fares")
    trips = w.replace(wh.fact_from_raw(warehouse_inputs(spark, data_dir)), FCT_TRIPS)
    year = F.year("pickup_datetime")
    learned = w.replace(fares.learn_fares(trips.where(year == learn_from)), "fare_rates")
    return fares.estimate_fares(trips.where(year == estimate), learned)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with values outside their documented domains, and the columns at fault.

    Stores ``clean_trips``, ``quarantined_trips`` and ``quarantine_summary``
    (failing trips per service and column).
    """
    inputs = warehouse_inputs(spark, data_dir)
    w = open_warehouse(spark, "quarantine", "quality")
    judged = w.replace(checks.broken_columns(_unioned(inputs), inputs.zones, inputs.payment_codes), "judged_trips")
    w.replace(judged.where("broken_columns = array()").drop("broken_columns"), "clean_trips")
    broken = w.replace(judged.where("broken_columns <> array()"), "quarantined_trips")
    w.replace(broken.select("service_type", F.explode("broken_columns").alias("column_name"))
              .groupBy("service_type", "column_name").agg(F.count("*").alias("trips")), "quarantine_summary")
    return broken


# --- full build and data tests ----------------------------------------------

def build_models(spark: SparkSession, data_dir: str, label: str = "warehouse") -> tuple[Warehouse, BuiltWarehouse]:
    """Build every warehouse model in dependency order and store the reused ones.

    Staging models are views; the unioned, enriched, zone, fact, vendor and
    revenue models are stored tables, each computed once from the stored
    model before it.
    """
    inputs = warehouse_inputs(spark, data_dir)
    w = open_warehouse(spark, label)
    stg_green = w.view(wh.stage_green(inputs.green), STG_GREEN)
    stg_yellow = w.view(wh.stage_yellow(inputs.yellow), STG_YELLOW)
    unioned = w.replace(wh.trips_unioned(spark.table(STG_GREEN), spark.table(STG_YELLOW)), INT_UNIONED)
    enriched = w.replace(wh.trips_enriched(unioned, inputs.payment_codes), INT_TRIPS)
    zones = w.replace(wh.dim_zones(inputs.zones), DIM_ZONES)
    fact = w.replace(wh.fact_trips(enriched, zones), FCT_TRIPS)
    vendors = w.replace(wh.dim_vendors(fact), DIM_VENDORS)
    revenue = w.replace(wh.monthly_zone_revenue(fact), FCT_REVENUE)
    built = BuiltWarehouse(
        stg_green=stg_green, stg_yellow=stg_yellow, int_trips=enriched, fct_trips=fact,
        dim_zones=zones, dim_vendors=vendors, revenue=revenue, payment_codes=inputs.payment_codes,
    )
    return w, built


def build_trip_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build, then the default data tests (stored as ``data_test_results``).

    Failing tests are reported, not raised, and never remove built tables.
    Returns the monthly revenue rows.
    """
    w, built = build_models(spark, data_dir)
    w.replace(checks.run_checks(built, expensive=False), "data_test_results")
    return built.revenue


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data test over a fresh build, with its failing count and status."""
    _, built = build_models(spark, data_dir, "quality")
    return checks.run_checks(built, expensive=False)


def _models(spark: SparkSession, data_dir: str) -> BuiltWarehouse:
    """Every model as a plan, so that a single check computes only what it reads and stores nothing."""
    inputs = warehouse_inputs(spark, data_dir)
    stg_green, stg_yellow, zones = wh.stage_green(inputs.green), wh.stage_yellow(inputs.yellow), wh.dim_zones(inputs.zones)
    enriched = wh.trips_enriched(wh.trips_unioned(stg_green, stg_yellow), inputs.payment_codes)
    fact = wh.fact_trips(enriched, zones)
    return BuiltWarehouse(
        stg_green=stg_green, stg_yellow=stg_yellow, int_trips=enriched, fct_trips=fact, dim_zones=zones,
        dim_vendors=wh.dim_vendors(fact), revenue=wh.monthly_zone_revenue(fact), payment_codes=inputs.payment_codes,
    )


def staging_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.staging_not_null_checks(_models(spark, data_dir))


def trip_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.trip_not_null_checks(_models(spark, data_dir))


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expensive trip_id uniqueness tests, switched on."""
    return checks.duplicate_trip_ids(_models(spark, data_dir), expensive=True)


def unexpected_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unexpected_service_types(_models(spark, data_dir))


def fact_orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.fact_orphan_locations(_models(spark, data_dir))


def revenue_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.revenue_key_duplicates(_models(spark, data_dir))


def dimension_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.dimension_key_checks(_models(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.revenue_reconciliation(_models(spark, data_dir))


FRESHNESS_AS_OF = dt.datetime(2021, 1, 2)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of both raw feeds at 2021-01-02 00:00 (warn after 24 h, error after 48 h)."""
    configure(spark)
    return checks.source_freshness(
        {
            "green_tripdata": (read_feed(spark, data_dir, "green"), "lpep_pickup_datetime"),
            "yellow_tripdata": (read_feed(spark, data_dir, "yellow"), "tpep_pickup_datetime"),
        },
        FRESHNESS_AS_OF,
    )


# --- named reports -------------------------------------------------------------

def _green(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_feed(spark, data_dir, "green")


def _yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_feed(spark, data_dir, "yellow")


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips picked up in November 2019 with at most one mile."""
    return reports.short_trip_count(_green(spark, data_dir), dt.datetime(2019, 11, 1), dt.datetime(2019, 12, 1), 1.0)


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.longest_trip_day(_green(spark, data_dir), 100.0)


def top_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green pickup zone with the largest total amount on 2019-11-18."""
    return reports.top_pickup_zone(_green(spark, data_dir), read_table(spark, data_dir, "taxi_zones"), dt.date(2019, 11, 18))


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single tip by dropoff zone for November 2019 green pickups in location 74's zone."""
    return reports.top_tip_dropoff_zone(
        _green(spark, data_dir), read_table(spark, data_dir, "taxi_zones"),
        dt.datetime(2019, 11, 1), dt.datetime(2019, 12, 1), pickup_location_id=74,
    )


def _stored_yellow_copy(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """A native (stored) copy of the yellow feed, as ``taxi.yellow_tripdata``."""
    return open_warehouse(spark, label, "taxi").replace(_yellow(spark, data_dir), "yellow_tripdata")


def _agree(external: DataFrame, native: DataFrame) -> DataFrame:
    """Return ``native``'s one-row answer after checking it equals ``external``'s."""
    a, b = external.first(), native.first()
    if a != b:
        raise AssertionError(f"external read gives {a}, stored table gives {b}")
    return native


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow row count over the landed files and over a stored copy; both must agree."""
    native = _stored_yellow_copy(spark, data_dir, "record-count")
    return _agree(reports.record_count(_yellow(spark, data_dir)), reports.record_count(native))


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    native = _stored_yellow_copy(spark, data_dir, "distinct-pickups")
    return _agree(reports.distinct_pickup_locations(_yellow(spark, data_dir)), reports.distinct_pickup_locations(native))


def approx_distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_pickup_locations(_yellow(spark, data_dir))


def _yellow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed yellow files registered as the catalog view ``taxi_landed.yellow_tripdata``.

    Registering points the view at the files in place; no rows are copied.
    """
    configure(spark)
    w = Warehouse(spark, new_run_dir(spark, "yellow-table"), "taxi_landed")
    return w.register("yellow_tripdata", table_path(data_dir, "yellow_trips"))


def pickup_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(_yellow_table(spark, data_dir), ["PULocationID"])


def pickup_dropoff_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(_yellow_table(spark, data_dir), ["PULocationID", "DOLocationID"])


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zero_fare_count(_yellow(spark, data_dir))


VENDOR_RANGE = (dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 16))


def vendors_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct yellow vendor text for dropoffs in [2019-03-01, 2019-03-16)."""
    return reports.vendors_in_range(_yellow(spark, data_dir), *VENDOR_RANGE)


def _partitioned_yellow(spark: SparkSession, data_dir: str, label: str) -> str:
    path = f"{new_run_dir(spark, label)}/yellow_tripdata_partitioned"
    write_partitioned_clustered(_yellow(spark, data_dir), path, "tpep_dropoff_datetime", ["VendorID"])
    return path


def partition_trips_by_dropoff_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips rewritten partitioned by dropoff date and clustered by vendor, read back."""
    return read_partitioned(spark, _partitioned_yellow(spark, data_dir, "partitioned"))


def vendors_in_range_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vendors_in_range`` answered from the dropoff-partitioned layout, reading only
    the partitions of 2019-03-01 to 2019-03-15."""
    path = _partitioned_yellow(spark, data_dir, "pruned")
    rows = read_partitioned_range(spark, path, "tpep_dropoff_datetime", *VENDOR_RANGE)
    return rows.select("VendorID").distinct()


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(_yellow(spark, data_dir), 20)


# --- ride feed -------------------------------------------------------------------

def load_api_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride feed pages -> flat rides, replacing the ``rides`` table."""
    configure(spark)
    rides_df = rides.rides_from_pages(read_table(spark, data_dir, "ride_pages"))
    return open_warehouse(spark, "rides", "taxi_rides").replace(rides_df, "rides")


def fetch_api_rides(spark: SparkSession, url: str, token: str | None = None, page_param: str = "page",
                    base_page: int = 1) -> DataFrame:
    """Fetch the paged ride feed from ``url`` on the executors -> flat rides, replacing ``rides``.

    ``url`` carries a ``{page}`` slot or gets ``page_param=N`` added; a
    bearer ``token`` is sent when given.  The fetched pages are kept in the
    run folder, next to the rides table.
    """
    configure(spark)
    w = open_warehouse(spark, "rides-fetched", "taxi_rides")
    fetched = fetch_pages(spark, url, f"{w.root}/pages", page_param=page_param, base_page=base_page, token=token)
    return w.replace(rides.rides_from_pages(fetched), "rides")


def follow_ride_feed(spark: SparkSession, url: str, root: str, token: str | None = None, page_param: str = "page",
                     base_page: int = 1) -> DataFrame:
    """Add what the ride feed has gained since the last run to the ``rides`` table below ``root``, and return the table."""
    configure(spark)
    return follow_feed(Warehouse(spark, root, "followed_rides"), url, token=token, page_param=page_param, base_page=base_page)


def ride_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_date_range(load_api_rides(spark, data_dir))


def credit_card_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.credit_card_share(load_api_rides(spark, data_dir))


def total_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.total_tips(load_api_rides(spark, data_dir))


# --- monthly loader -----------------------------------------------------------

def yellow_row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw yellow row with its loader fingerprint ``unique_row_id``."""
    return loader.fingerprint_rows(_yellow(spark, data_dir), "yellow")


def green_row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw green row with its loader fingerprint ``unique_row_id``."""
    return loader.fingerprint_rows(_green(spark, data_dir), "green")


def _load_all_months_twice(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    configure(spark)
    raw = read_feed(spark, data_dir, service)
    monthly = loader.MonthlyLoader(spark, service, new_run_dir(spark, f"load-{service}"))
    monthly.load_files(raw)
    monthly.load_files(raw)
    return monthly.target()


def load_yellow_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all yellow monthly files in one pass, then load them all again;
    the second pass adds nothing.  Returns the loaded table."""
    return _load_all_months_twice(spark, data_dir, "yellow")


def load_green_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`load_yellow_months`, for the green feed."""
    return _load_all_months_twice(spark, data_dir, "green")


def load_landed_csv_files(spark: SparkSession, folder: str, root: str | None = None, passes: int = 2) -> DataFrame:
    """Load all landed monthly CSV files of both services, ``passes`` times, and report each load.

    The loaded tables stay under ``root``; a later run with the same root
    inserts only rows it has not seen.  Returns (load_pass, filename,
    rows_read, rows_inserted).
    """
    configure(spark)
    root = root or new_run_dir(spark, "landed-csv")
    rows = []
    for load_pass in range(1, passes + 1):
        for service in ("green", "yellow"):
            for r in loader.load_folder(loader.MonthlyLoader(spark, service, f"{root}/{service}"), folder):
                rows.append((load_pass, r.file.removesuffix(".gz"), r.rows_read, r.rows_inserted))
    return spark.createDataFrame(rows, "load_pass int, filename string, rows_read bigint, rows_inserted bigint")


def count_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per green 2020 monthly file (0 for an empty month) plus the year's total."""
    return reports.monthly_file_row_counts(_green(spark, data_dir), "green", 2020)


def select_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow files of January to March 2020, tagged with their file month."""
    return files.select_monthly_files(_yellow(spark, data_dir), "yellow", [2020], [1, 2, 3])


# --- incremental fact ----------------------------------------------------------

def _fact_of_files(inputs: wh.WarehouseInputs, keep) -> DataFrame:
    return wh.fact_from_raw(wh.WarehouseInputs(
        green=inputs.green.where(keep), yellow=inputs.yellow.where(keep),
        payment_codes=inputs.payment_codes, zones=inputs.zones,
    ))


def _file_month(col: str = "source_file"):
    return files.file_month(F.col(col))


def refresh_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run over the 2019 files, then an incremental run over all files."""
    inputs = warehouse_inputs(spark, data_dir)
    w = open_warehouse(spark, "refresh-fact", EXAMPLES)
    first = _fact_of_files(inputs, F.year(_file_month()) == 2019)
    incremental.refresh_fact(w, FCT_TRIPS, first)
    return incremental.refresh_fact(w, FCT_TRIPS, wh.fact_from_raw(inputs))


def late_arriving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips the incremental refresh skips, per service and pickup month.

    The stored fact holds the 2019 files; the refresh batch is the fact of
    all files.  Batch trips absent from the stored fact and picked up no
    later than its latest pickup (or with no pickup time) never arrive
    through a refresh; this reports their count and total amount, with the
    mark that excluded them.
    """
    inputs = warehouse_inputs(spark, data_dir)
    w = open_warehouse(spark, "late-trips", EXAMPLES)
    stored = incremental.refresh_fact(w, FCT_TRIPS, _fact_of_files(inputs, F.year(_file_month()) == 2019))
    return incremental.skipped_summary(stored, wh.fact_from_raw(inputs))


def backfill_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a fact that was refreshed after 2019 and then with all files: its trips
    per service and month before, added and after."""
    inputs = warehouse_inputs(spark, data_dir)
    w = open_warehouse(spark, "backfill-fact", EXAMPLES)
    full = wh.fact_from_raw(inputs)
    incremental.refresh_fact(w, FCT_TRIPS, _fact_of_files(inputs, F.year(_file_month()) == 2019))
    incremental.refresh_fact(w, FCT_TRIPS, full)
    return incremental.backfill_fact(w, FCT_TRIPS, full)


def upsert_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact of files 2019-01..06, merged with the full fact's June-July 2019 pickups."""
    inputs = warehouse_inputs(spark, data_dir)
    w = open_warehouse(spark, "upsert-fact", EXAMPLES)
    target = _fact_of_files(inputs, _file_month() <= F.lit(dt.date(2019, 6, 1)))
    replace_months(w, FCT_TRIPS, target, "pickup_datetime")
    batch = filter_time_range(wh.fact_from_raw(inputs), "pickup_datetime", dt.datetime(2019, 6, 1), dt.datetime(2019, 8, 1))
    return incremental.upsert_fact(w, FCT_TRIPS, batch)


def fact_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`upsert_fact_trips`, with the stored fact lacking the duration and
    payment label; the merge appends those two columns."""
    inputs = warehouse_inputs(spark, data_dir)
    w = open_warehouse(spark, "fact-add-columns", EXAMPLES)
    target = _fact_of_files(inputs, _file_month() <= F.lit(dt.date(2019, 6, 1)))
    replace_months(w, FCT_TRIPS, target.drop("trip_duration_minutes", "payment_type_description"), "pickup_datetime")
    batch = filter_time_range(wh.fact_from_raw(inputs), "pickup_datetime", dt.datetime(2019, 6, 1), dt.datetime(2019, 8, 1))
    return incremental.upsert_fact(w, FCT_TRIPS, batch)


# --- ad-hoc SQL -------------------------------------------------------------------

# Default ad-hoc question: trips, revenue and tips per borough and service for 2019-2020 pickups.
ADHOC_SQL = """
SELECT z.borough, t.service, count(*) AS trips,
       round(sum(t.total_amount), 2) AS total_amount, round(avg(t.tip_amount), 4) AS avg_tip
FROM (
  SELECT 'yellow' AS service, PULocationID, tpep_pickup_datetime AS pickup, total_amount, tip_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', PULocationID, lpep_pickup_datetime, total_amount, tip_amount FROM green_trips
) t
JOIN taxi_zones z ON try_cast(t.PULocationID AS INT) = z.locationid
WHERE t.pickup >= TIMESTAMP_NTZ'2019-01-01 00:00:00' AND t.pickup < TIMESTAMP_NTZ'2021-01-01 00:00:00'
GROUP BY z.borough, t.service
"""


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = ADHOC_SQL) -> DataFrame:
    """Register the trip tables as views (``taxi.<name>`` and ``<name>``) and run SQL text."""
    configure(spark)
    tables = {n: read_table(spark, data_dir, n) for n in ("yellow_trips", "green_trips", "taxi_zones", "payment_codes")}
    catalog.register_tables(spark, tables)
    spark.sql("CREATE SCHEMA IF NOT EXISTS taxi")
    for n in tables:
        spark.sql(f"CREATE OR REPLACE VIEW taxi.{n} AS SELECT * FROM parquet.`{table_path(data_dir, n)}`")
    return catalog.run_sql(spark, text)


# --- raw tables and database copies ---------------------------------------------

RAW_YEARS = [2019, 2020]


def build_raw_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every 2019-2020 monthly file of both services to Parquet, then
    replace ``prod.green_tripdata`` and ``prod.yellow_tripdata``.  Returns the
    files converted by this run."""
    configure(spark)
    root = new_run_dir(spark, "raw-tables")
    w = Warehouse(spark, root, "prod")
    feeds = {"green": read_feed(spark, data_dir, "green"), "yellow": read_feed(spark, data_dir, "yellow")}
    return raw_tables.build_raw_tables(spark, feeds, f"{root}/converted", w, RAW_YEARS)


def load_trips_to_database(spark: SparkSession, data_dir: str, url: str | None = None,
                           file: str = "green_tripdata_2019-11.csv.gz") -> DataFrame:
    """Copy one month of green trips and the zone lookup into database tables
    (10,000-row insert batches), then count both tables back from the database.

    Without ``url`` an embedded in-memory Derby database is used; it lives in
    the Spark JVM and opens no port.
    """
    configure(spark)
    url = url or f"jdbc:derby:memory:tripworks_{uuid.uuid4().hex[:8]};create=true"
    table = re.sub(r"[^A-Za-z0-9_]", "_", file.removesuffix(".csv.gz"))
    month = _green(spark, data_dir).where(F.col("source_file") == file)
    zones = read_table(spark, data_dir, "taxi_zones")
    jdbc.write_jdbc(month, url, table, batch=10_000)
    jdbc.write_jdbc(zones, url, "taxi_zone_lookup", batch=10_000)
    counts = [(table, jdbc.count_table(spark, url, table)), ("taxi_zone_lookup", jdbc.count_table(spark, url, "taxi_zone_lookup"))]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
