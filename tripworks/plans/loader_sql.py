"""Reference SQL (DuckDB dialect) for the monthly loader's fingerprints and
for the final loaded table after every file is loaded twice in name order."""

from tripworks.plans.warehouse_sql import TS_TEXT

# Shortest text of a double without trailing '.0' (7.0 -> '7', -0.0 -> '-0').
_DOUBLE_TEXT = "regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"


def _fingerprint(pickup: str, dropoff: str) -> str:
    parts = [
        "VendorID",
        TS_TEXT.format(c=pickup),
        TS_TEXT.format(c=dropoff),
        "PULocationID",
        "DOLocationID",
        _DOUBLE_TEXT.format(c="fare_amount"),
        _DOUBLE_TEXT.format(c="trip_distance"),
    ]
    return "md5(" + " || ".join(f"coalesce({p}, '')" for p in parts) + ")"


YELLOW_FINGERPRINT = _fingerprint("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_FINGERPRINT = _fingerprint("lpep_pickup_datetime", "lpep_dropoff_datetime")

YELLOW_ROW_FINGERPRINTS_SQL = f"SELECT *, {YELLOW_FINGERPRINT} AS unique_row_id FROM yellow_trips"

GREEN_ROW_FINGERPRINTS_SQL = f"SELECT *, {GREEN_FINGERPRINT} AS unique_row_id FROM green_trips"


def _loaded(table: str, fingerprint: str, raw_cols: str) -> str:
    # A row goes in when no file earlier in name order holds its fingerprint.
    return f"""
WITH stamped AS (
  SELECT *, {fingerprint} AS unique_row_id, regexp_replace(source_file, '\\.gz$', '') AS filename FROM {table}
), ranked AS (
  SELECT *, min(source_file) OVER (PARTITION BY unique_row_id) AS first_file FROM stamped
)
SELECT unique_row_id, filename, {raw_cols} FROM ranked WHERE source_file = first_file
"""


LOAD_YELLOW_MONTHS_SQL = _loaded(
    "yellow_trips", YELLOW_FINGERPRINT,
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge",
)

LOAD_GREEN_MONTHS_SQL = _loaded(
    "green_trips", GREEN_FINGERPRINT,
    "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
    "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge",
)

# Every 2019-2020 monthly file is converted on a first run.
BUILD_RAW_TRIP_TABLES_SQL = """
WITH files AS (
  SELECT 'green' AS service, source_file FROM green_trips
  UNION ALL
  SELECT 'yellow', source_file FROM yellow_trips
)
SELECT service, CAST(strptime(regexp_extract(source_file, '_(\\d{4}-\\d{2})\\.', 1) || '-01', '%Y-%m-%d') AS DATE) AS file_month,
       count(*) AS row_count
FROM files
WHERE regexp_extract(source_file, '_(\\d{4})-', 1) IN ('2019', '2020')
GROUP BY 1, 2
"""
