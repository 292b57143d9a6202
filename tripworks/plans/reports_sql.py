"""Reference SQL (DuckDB dialect) for the named reports, with the parameters
the published jobs use, over the landed tables registered under their names."""

from tripworks.plans.warehouse_sql import FILE_MONTH

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS trips_le_1mi FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01 00:00:00'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_trips WHERE trip_distance < 100
GROUP BY 1 ORDER BY max_trip_distance DESC, pickup_day ASC NULLS LAST LIMIT 1
"""

# Whole-number text ('74', '74.0') as an integer; other text matches no zone.
_WHOLE = "TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)(\\.0*)?$', 1) AS INTEGER)"

TOP_PICKUP_ZONE_SQL = f"""
SELECT z.zone AS pickup_zone, sum(t.total_amount) AS total_amount_sum
FROM green_trips t JOIN taxi_zones z ON {_WHOLE.format(c='t.PULocationID')} = z.locationid
WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-11-18 00:00:00' AND t.lpep_pickup_datetime < TIMESTAMP '2019-11-19 00:00:00'
GROUP BY z.zone ORDER BY total_amount_sum DESC NULLS LAST, pickup_zone LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_SQL = f"""
SELECT dz.zone AS dropoff_zone, max(t.tip_amount) AS max_tip
FROM green_trips t
JOIN taxi_zones pz ON {_WHOLE.format(c='t.PULocationID')} = pz.locationid
JOIN taxi_zones dz ON {_WHOLE.format(c='t.DOLocationID')} = dz.locationid
WHERE pz.zone IN (SELECT zone FROM taxi_zones WHERE locationid = 74)
  AND t.lpep_pickup_datetime >= TIMESTAMP '2019-11-01 00:00:00' AND t.lpep_pickup_datetime < TIMESTAMP '2019-12-01 00:00:00'
GROUP BY dz.zone ORDER BY max_tip DESC NULLS FIRST, dropoff_zone LIMIT 1
"""

RECORD_COUNT_SQL = "SELECT count(*) AS records FROM yellow_trips"

DISTINCT_PICKUP_LOCATIONS_SQL = "SELECT count(DISTINCT PULocationID) AS distinct_pu_location_ids FROM yellow_trips"

PICKUP_LOCATION_IDS_SQL = "SELECT PULocationID FROM yellow_trips"

PICKUP_DROPOFF_LOCATION_IDS_SQL = "SELECT PULocationID, DOLocationID FROM yellow_trips"

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS records_with_zero_fare FROM yellow_trips WHERE fare_amount = 0"

VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2019-03-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2019-03-16 00:00:00'
"""

# The partitioned rewrite reads back as the same multiset of rows.
PARTITION_TRIPS_BY_DROPOFF_DAY_SQL = "SELECT * FROM yellow_trips"

COUNT_ROWS_PER_FILE_SQL = """
WITH months AS (SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) r(m)),
per_month AS (
  SELECT month, (SELECT count(*) FROM green_trips
                 WHERE source_file = 'green_tripdata_2020-' || lpad(CAST(month AS VARCHAR), 2, '0') || '.csv.gz') AS rows
  FROM months
)
SELECT month, rows FROM per_month
UNION ALL
SELECT NULL, CAST(sum(rows) AS BIGINT) FROM per_month
"""

SELECT_MONTHLY_FILES_SQL = f"""
SELECT *, {FILE_MONTH} AS file_month
FROM yellow_trips
WHERE source_file IN ('yellow_tripdata_2020-01.csv.gz', 'yellow_tripdata_2020-02.csv.gz', 'yellow_tripdata_2020-03.csv.gz')
"""

LOAD_TRIPS_TO_DATABASE_SQL = """
SELECT 'green_tripdata_2019_11' AS table_name, count(*) AS row_count FROM green_trips
WHERE source_file = 'green_tripdata_2019-11.csv.gz'
UNION ALL
SELECT 'taxi_zone_lookup', count(*) FROM taxi_zones
"""
