"""Reference SQL of the reports on monthly files, for DuckDB over the landed tables."""

from tripworks.schemas import RAW_FIELDS, D

# Staged columns that two equal reports of a trip share, by their raw names.
_STAGED = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "pickup", "dropoff", "store_and_fwd_flag", "passenger_count",
           "payment_type", "trip_type"]
_STAGED_MONEY = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]
_REPORT = ", ".join([f"CAST({c} AS INTEGER) AS {c}" if c.endswith("ID") else c for c in _STAGED]
                    + [f"CAST({c} AS DECIMAL(18,3)) AS {c}" for c in _STAGED_MONEY])

TRACE_ROWS_SQL = f"""WITH
landed AS (
    SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, * FROM green_trips
    UNION ALL BY NAME
    SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, * FROM yellow_trips
),
report AS (SELECT DISTINCT service_type, source_file, {_REPORT} FROM landed WHERE VendorID IS NOT NULL),
kept AS (
    SELECT * FROM report QUALIFY row_number() OVER (
        PARTITION BY service_type, VendorID, pickup, PULocationID ORDER BY dropoff NULLS LAST, source_file,
        RatecodeID NULLS LAST, DOLocationID NULLS LAST, store_and_fwd_flag NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
        trip_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
        ehail_fee NULLS LAST, improvement_surcharge NULLS LAST, total_amount NULLS LAST) = 1
)
SELECT l.service_type, l.source_file, count(*) AS rows_landed, count(*) FILTER (VendorID IS NULL) AS rows_without_vendor,
       count(VendorID) - any_value(coalesce(r.n, 0)) AS rows_repeated, any_value(coalesce(r.n, 0) - coalesce(k.n, 0)) AS rows_superseded,
       any_value(coalesce(k.n, 0)) AS rows_in_fact, sum(CAST(total_amount AS DECIMAL(18,3))) AS amount_landed,
       sum(CAST(total_amount AS DECIMAL(18,3))) FILTER (VendorID IS NULL) AS amount_without_vendor, any_value(k.amount) AS amount_in_fact
FROM landed l
LEFT JOIN (SELECT service_type, source_file, count(*) AS n FROM report GROUP BY ALL) r USING (service_type, source_file)
LEFT JOIN (SELECT service_type, source_file, count(*) AS n, sum(total_amount) AS amount FROM kept GROUP BY ALL) k USING (service_type, source_file)
GROUP BY ALL
"""


def _column_profile(service: str, column: str, value: str) -> str:
    return f"""
SELECT '{service.title()}' AS service_type, source_file, '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_rows,
       count(DISTINCT v) AS distinct_values, count(DISTINCT v) FILTER (source_file = first_file) AS new_values,
       count(v) FILTER (source_file = first_file) AS rows_with_new_values
FROM (SELECT source_file, {value} AS v, min(source_file) OVER (PARTITION BY {value}) AS first_file FROM {service}_trips)
GROUP BY source_file"""


PROFILE_FILES_SQL = "\nUNION ALL".join(
    _column_profile(service, column, f"CASE WHEN {column} = 0 THEN 0 ELSE {column} END" if kind == D else column)
    for service, fields in RAW_FIELDS.items() for column, kind in fields)
