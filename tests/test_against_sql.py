"""Each published job against its reference SQL, run in DuckDB over the same
landed tables: the small table set and the one with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tripworks import jobs
from tripworks.plans import checks_sql, demand_sql, file_audit_sql, reports_sql, rides_sql, warehouse_sql
from tripworks.plans import loader_sql

CASES = {
    "stage_yellow_trips": (jobs.stage_yellow_trips, warehouse_sql.STAGE_YELLOW_TRIPS_SQL),
    "stage_green_trips": (jobs.stage_green_trips, warehouse_sql.STAGE_GREEN_TRIPS_SQL),
    "stage_green_trips_lenient": (jobs.stage_green_trips_lenient, warehouse_sql.STAGE_GREEN_TRIPS_LENIENT_SQL),
    "stage_yellow_trips_dev": (jobs.stage_yellow_trips_dev, warehouse_sql.STAGE_YELLOW_TRIPS_DEV_SQL),
    "trips_unioned": (jobs.trips_unioned, warehouse_sql.TRIPS_UNIONED_SQL),
    "trips_enriched": (jobs.trips_enriched, warehouse_sql.TRIPS_ENRICHED_SQL),
    "dim_zones": (jobs.dim_zones, warehouse_sql.DIM_ZONES_SQL),
    "fact_trips": (jobs.fact_trips, warehouse_sql.FACT_TRIPS_SQL),
    "dim_vendors": (jobs.dim_vendors, warehouse_sql.DIM_VENDORS_SQL),
    "monthly_zone_revenue": (jobs.monthly_zone_revenue, warehouse_sql.MONTHLY_ZONE_REVENUE_SQL),
    "borough_monthly_revenue": (jobs.borough_monthly_revenue, warehouse_sql.BOROUGH_MONTHLY_REVENUE_SQL),
    "zone_pair_trip_counts": (jobs.zone_pair_trip_counts, warehouse_sql.ZONE_PAIR_TRIP_COUNTS_SQL),
    "payment_mix_by_month": (jobs.payment_mix_by_month, warehouse_sql.PAYMENT_MIX_BY_MONTH_SQL),
    "trips_by_hour_of_day": (jobs.trips_by_hour_of_day, warehouse_sql.TRIPS_BY_HOUR_OF_DAY_SQL),
    "daily_zone_demand": (jobs.daily_zone_demand, demand_sql.DAILY_ZONE_DEMAND_SQL),
    "peak_trips_under_way": (jobs.peak_trips_under_way, demand_sql.PEAK_TRIPS_UNDER_WAY_SQL),
    "trace_rows_to_fact": (jobs.trace_rows_to_fact, file_audit_sql.TRACE_ROWS_SQL),
    "profile_monthly_files": (jobs.profile_monthly_files, file_audit_sql.PROFILE_FILES_SQL),
    "build_trip_warehouse": (jobs.build_trip_warehouse, warehouse_sql.MONTHLY_ZONE_REVENUE_SQL),
    "refresh_fact_trips": (jobs.refresh_fact_trips, warehouse_sql.REFRESH_FACT_TRIPS_SQL),
    "late_arriving_trips": (jobs.late_arriving_trips, warehouse_sql.LATE_ARRIVING_TRIPS_SQL),
    "upsert_fact_trips": (jobs.upsert_fact_trips, warehouse_sql.UPSERT_FACT_TRIPS_SQL),
    "fact_add_columns": (jobs.fact_add_columns, warehouse_sql.FACT_ADD_COLUMNS_SQL),
    "staging_not_null_checks": (jobs.staging_not_null_checks, checks_sql.STAGING_NOT_NULL_CHECKS_SQL),
    "trip_not_null_checks": (jobs.trip_not_null_checks, checks_sql.TRIP_NOT_NULL_CHECKS_SQL),
    "duplicate_trip_ids": (jobs.duplicate_trip_ids, checks_sql.DUPLICATE_TRIP_IDS_SQL),
    "unexpected_service_types": (jobs.unexpected_service_types, checks_sql.UNEXPECTED_SERVICE_TYPES_SQL),
    "fact_orphan_locations": (jobs.fact_orphan_locations, checks_sql.FACT_ORPHAN_LOCATIONS_SQL),
    "revenue_key_duplicates": (jobs.revenue_key_duplicates, checks_sql.REVENUE_KEY_DUPLICATES_SQL),
    "dimension_key_checks": (jobs.dimension_key_checks, checks_sql.DIMENSION_KEY_CHECKS_SQL),
    "revenue_reconciliation": (jobs.revenue_reconciliation, checks_sql.REVENUE_RECONCILIATION_SQL),
    "source_freshness": (jobs.source_freshness, checks_sql.SOURCE_FRESHNESS_SQL),
    "short_trip_count": (jobs.short_trip_count, reports_sql.SHORT_TRIP_COUNT_SQL),
    "longest_trip_day": (jobs.longest_trip_day, reports_sql.LONGEST_TRIP_DAY_SQL),
    "top_pickup_zone": (jobs.top_pickup_zone, reports_sql.TOP_PICKUP_ZONE_SQL),
    "top_tip_dropoff_zone": (jobs.top_tip_dropoff_zone, reports_sql.TOP_TIP_DROPOFF_ZONE_SQL),
    "record_count": (jobs.record_count, reports_sql.RECORD_COUNT_SQL),
    "distinct_pickup_locations": (jobs.distinct_pickup_locations, reports_sql.DISTINCT_PICKUP_LOCATIONS_SQL),
    "pickup_location_ids": (jobs.pickup_location_ids, reports_sql.PICKUP_LOCATION_IDS_SQL),
    "pickup_dropoff_location_ids": (jobs.pickup_dropoff_location_ids, reports_sql.PICKUP_DROPOFF_LOCATION_IDS_SQL),
    "zero_fare_count": (jobs.zero_fare_count, reports_sql.ZERO_FARE_COUNT_SQL),
    "vendors_in_range": (jobs.vendors_in_range, reports_sql.VENDORS_IN_RANGE_SQL),
    "vendors_in_range_pruned": (jobs.vendors_in_range_pruned, reports_sql.VENDORS_IN_RANGE_SQL),
    "partition_trips_by_dropoff_day": (jobs.partition_trips_by_dropoff_day, reports_sql.PARTITION_TRIPS_BY_DROPOFF_DAY_SQL),
    "count_rows_per_file": (jobs.count_rows_per_file, reports_sql.COUNT_ROWS_PER_FILE_SQL),
    "select_monthly_files": (jobs.select_monthly_files, reports_sql.SELECT_MONTHLY_FILES_SQL),
    "load_trips_to_database": (jobs.load_trips_to_database, reports_sql.LOAD_TRIPS_TO_DATABASE_SQL),
    "yellow_row_fingerprints": (jobs.yellow_row_fingerprints, loader_sql.YELLOW_ROW_FINGERPRINTS_SQL),
    "green_row_fingerprints": (jobs.green_row_fingerprints, loader_sql.GREEN_ROW_FINGERPRINTS_SQL),
    "build_raw_trip_tables": (jobs.build_raw_trip_tables, loader_sql.BUILD_RAW_TRIP_TABLES_SQL),
    "load_api_rides": (jobs.load_api_rides, rides_sql.LOAD_API_RIDES_SQL),
    "ride_date_range": (jobs.ride_date_range, rides_sql.RIDE_DATE_RANGE_SQL),
    "credit_card_share": (jobs.credit_card_share, rides_sql.CREDIT_CARD_SHARE_SQL),
    "total_tips": (jobs.total_tips, rides_sql.TOTAL_TIPS_SQL),
}

# The full warehouse chain is also checked on the plain small tables.
SMALL = ["trips_enriched", "fact_trips", "monthly_zone_revenue", "load_api_rides", "yellow_row_fingerprints",
         "late_arriving_trips", "borough_monthly_revenue",
         "zone_pair_trip_counts", "payment_mix_by_month", "trips_by_hour_of_day", "daily_zone_demand", "peak_trips_under_way",
         "trace_rows_to_fact", "profile_monthly_files"]


@pytest.mark.parametrize("name", list(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    con = duck(odd_dir)
    assert df.columns == [c[0] for c in con.execute(sql).description]
    assert_same_rows(df, con, sql)


@pytest.mark.parametrize("name", SMALL)
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)
