"""Reference SQL (DuckDB dialect) for the data-test suite, over the landed
tables registered as views under their own names."""

from tripworks.plans.warehouse_sql import TRIP_FACT_CTES, revenue_select

_MODELS = TRIP_FACT_CTES + ",\nrevenue AS (" + revenue_select("fact") + ")"

STAGING_NOT_NULL_CHECKS_SQL = TRIP_FACT_CTES + """
SELECT 'stg_green_tripdata' AS model, 'vendor_id' AS column_name, count(*) FILTER (WHERE vendor_id IS NULL) AS failing_rows FROM stg_green
UNION ALL SELECT 'stg_green_tripdata', 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg_green
UNION ALL SELECT 'stg_yellow_tripdata', 'vendor_id', count(*) FILTER (WHERE vendor_id IS NULL) FROM stg_yellow
UNION ALL SELECT 'stg_yellow_tripdata', 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg_yellow
"""

TRIP_NOT_NULL_CHECKS_SQL = TRIP_FACT_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS failing_rows FROM {cte}"
    for model, cte in (("int_trips", "enriched"), ("fct_trips", "fact"))
    for col in ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")
)

DUPLICATE_TRIP_IDS_SQL = TRIP_FACT_CTES + """
SELECT 'int_trips' AS model, trip_id, count(*) AS occurrences FROM enriched WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_trips', trip_id, count(*) FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
"""

UNEXPECTED_SERVICE_TYPES_SQL = _MODELS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, service_type, count(*) AS occurrences FROM {cte} "
    f"WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow') GROUP BY service_type"
    for model, cte in (("int_trips", "enriched"), ("fct_trips", "fact"), ("fct_monthly_zone_revenue", "revenue"))
)

FACT_ORPHAN_LOCATIONS_SQL = TRIP_FACT_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, {col} AS location_id, count(*) AS occurrences FROM fact "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT locationid FROM taxi_zones) GROUP BY {col}"
    for col in ("pickup_location_id", "dropoff_location_id")
)

REVENUE_KEY_DUPLICATES_SQL = _MODELS + """
SELECT pickup_zone, revenue_month, service_type, count(*) AS occurrences FROM revenue
GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1
"""

DIMENSION_KEY_CHECKS_SQL = TRIP_FACT_CTES + """,
vendors AS (SELECT DISTINCT vendor_id FROM fact),
keys AS (
  SELECT 'dim_zones' AS model, 'location_id' AS column_name, CAST(locationid AS INTEGER) AS k FROM taxi_zones
  UNION ALL SELECT 'dim_vendors', 'vendor_id', vendor_id FROM vendors
  UNION ALL SELECT 'payment_type_lookup', 'payment_type', payment_type FROM payment_codes
)
SELECT model, column_name, 'not_null' AS test, count(*) FILTER (WHERE k IS NULL) AS failing_rows
FROM keys GROUP BY model, column_name
UNION ALL
SELECT model, column_name, 'unique', (SELECT count(*) FROM (
    SELECT k FROM keys i WHERE i.model = o.model AND k IS NOT NULL GROUP BY k HAVING count(*) > 1))
FROM (SELECT DISTINCT model, column_name FROM keys) o
"""

REVENUE_RECONCILIATION_SQL = _MODELS + """,
f AS (SELECT service_type, CAST(sum(total_amount) AS DECIMAL(38,3)) AS fact_total_amount, count(*) AS fact_trips
      FROM fact GROUP BY service_type),
r AS (SELECT service_type, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue_total_amount,
             CAST(sum(total_monthly_trips) AS BIGINT) AS revenue_trips
      FROM revenue GROUP BY service_type)
SELECT f.service_type, fact_total_amount, revenue_total_amount, fact_trips, revenue_trips,
       coalesce(fact_total_amount IS NOT DISTINCT FROM revenue_total_amount AND fact_trips = revenue_trips, false) AS matched
FROM f LEFT JOIN r USING (service_type)
"""

SOURCE_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'green_tripdata' AS source, max(lpep_pickup_datetime) AS max_loaded_at FROM green_trips
  UNION ALL
  SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_trips
), a AS (
  SELECT source, max_loaded_at,
         (epoch_us(TIMESTAMP '2021-01-02 00:00:00') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours
  FROM s
)
SELECT source, max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""
