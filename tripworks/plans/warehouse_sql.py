"""Reference SQL (DuckDB dialect) for the warehouse models.

These statements state independently what the Spark models compute, over
the landed tables registered as views under their own names
(``yellow_trips``, ``green_trips``, ``taxi_zones``, ``payment_codes``).
Tests run them in DuckDB and compare the results with the Spark jobs.
"""

# Text of a timestamp inside a hashed key: seconds, plus six fractional digits
# only when the time has a fraction.
TS_TEXT = (
    "(strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 <> 0 "
    "THEN '.' || lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END)"
)

# Lenient integer rule: only a plain integer literal converts, anything else is NULL.
PLAIN_INT = "CASE WHEN regexp_full_match(trim(CAST({c} AS VARCHAR)), '[+-]?[0-9]+') THEN TRY_CAST(trim(CAST({c} AS VARCHAR)) AS INTEGER) END"


def _stage_green(name: str, raw_filter: str, lenient: bool = False) -> str:
    def code(c: str) -> str:
        return PLAIN_INT.format(c=c) if lenient else f"CAST({c} AS INTEGER)"

    return f"""{name} AS (
  SELECT {code('VendorID')} AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, {code('trip_type')} AS trip_type,
         CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
         CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
         CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,3)) AS total_amount, {code('payment_type')} AS payment_type
  FROM green_trips WHERE VendorID IS NOT NULL AND ({raw_filter})
)"""


def _stage_yellow(name: str, raw_filter: str) -> str:
    return f"""{name} AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
         CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount, CAST(extra AS DECIMAL(18,3)) AS extra,
         CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
         CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,3)) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type
  FROM yellow_trips WHERE VendorID IS NOT NULL AND ({raw_filter})
)"""


def trip_ctes(suffix: str = "", raw_filter: str = "TRUE") -> str:
    """CTEs ``stg_green``, ``stg_yellow``, ``unioned``, ``ranked``, ``enriched`` and
    ``fact`` (each name followed by ``suffix``) over the raw rows passing ``raw_filter``."""
    s = suffix
    nul = "'_dbt_utils_surrogate_key_null_'"
    return _stage_green(f"stg_green{s}", raw_filter) + ",\n" + _stage_yellow(f"stg_yellow{s}", raw_filter) + f""",
unioned{s} AS (
  SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
         store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, 'Green' AS service_type
  FROM stg_green{s}
  UNION ALL
  SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
         store_and_fwd_flag, passenger_count, trip_distance, 1, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, CAST(0 AS DECIMAL(18,3)), improvement_surcharge, total_amount, payment_type, 'Yellow'
  FROM stg_yellow{s}
), ranked{s} AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST,
             dropoff_datetime ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST,
             trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST,
             mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
             improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM unioned{s}
), enriched{s} AS (
  SELECT md5(concat_ws('-',
           coalesce(CAST(vendor_id AS VARCHAR), {nul}),
           coalesce({TS_TEXT.format(c='pickup_datetime')}, {nul}),
           coalesce(CAST(pickup_location_id AS VARCHAR), {nul}),
           coalesce(service_type, {nul}))) AS trip_id,
         vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
         dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
         coalesce(r.payment_type, 0) AS payment_type, coalesce(p.description, 'Unknown') AS payment_type_description
  FROM ranked{s} r LEFT JOIN payment_codes p ON coalesce(r.payment_type, 0) = p.payment_type
  WHERE rn = 1
), fact{s} AS (
  SELECT e.trip_id, e.vendor_id, e.service_type, e.rate_code_id,
         e.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
         e.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
         e.pickup_datetime, e.dropoff_datetime, e.store_and_fwd_flag, e.passenger_count, e.trip_distance,
         e.trip_type, date_diff('minute', e.pickup_datetime, e.dropoff_datetime) AS trip_duration_minutes,
         e.fare_amount, e.extra, e.mta_tax, e.tip_amount, e.tolls_amount, e.ehail_fee, e.improvement_surcharge,
         e.total_amount, e.payment_type, e.payment_type_description
  FROM enriched{s} e
  LEFT JOIN taxi_zones pz ON e.pickup_location_id = pz.locationid
  LEFT JOIN taxi_zones dz ON e.dropoff_location_id = dz.locationid
)"""


def revenue_select(fact: str, key: str = "pickup_zone", label: str | None = "Unknown Zone") -> str:
    """Monthly revenue per ``key`` (the zone name by default), month and service
    over the CTE ``fact``; a NULL ``key`` reads ``label`` after grouping."""
    key_out = f"coalesce({key}, '{label}') AS {key}" if label is not None else key
    return f"""
SELECT {key_out},
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(38,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(38,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(38,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(38,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(38,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(38,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(38,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM {fact}
GROUP BY {fact}.{key}, CAST(date_trunc('month', pickup_datetime) AS DATE), service_type
"""


# Staged, unioned, deduplicated and enriched trips, then the fact, over all raw rows.
TRIP_FACT_CTES = "WITH " + trip_ctes()

STAGE_GREEN_TRIPS_SQL = TRIP_FACT_CTES + "\nSELECT * FROM stg_green"

STAGE_YELLOW_TRIPS_SQL = TRIP_FACT_CTES + "\nSELECT * FROM stg_yellow"

STAGE_YELLOW_TRIPS_DEV_SQL = TRIP_FACT_CTES + """
SELECT * FROM stg_yellow
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'
"""

STAGE_GREEN_TRIPS_LENIENT_SQL = "WITH " + _stage_green("stg_green_lenient", "TRUE", lenient=True) + \
    "\nSELECT * FROM stg_green_lenient"

TRIPS_UNIONED_SQL = TRIP_FACT_CTES + "\nSELECT * FROM unioned"

TRIPS_ENRICHED_SQL = TRIP_FACT_CTES + "\nSELECT * FROM enriched"

FACT_TRIPS_SQL = TRIP_FACT_CTES + "\nSELECT * FROM fact"

MONTHLY_ZONE_REVENUE_SQL = TRIP_FACT_CTES + revenue_select("fact")

DIM_VENDORS_SQL = TRIP_FACT_CTES + """
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM fact
"""

DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

# Month named by a raw row's source file (``<service>_tripdata_YYYY-MM.csv.gz``).
FILE_MONTH = "CAST(strptime(regexp_extract(source_file, '_(\\d{4}-\\d{2})\\.', 1) || '-01', '%Y-%m-%d') AS DATE)"

# Incremental fact refresh: a first run over the 2019 files, then every later
# pickup of the full fact, merged on trip_id.
_REFRESH_CTES = "WITH " + trip_ctes("_first", f"year({FILE_MONTH}) = 2019") + ",\n" + trip_ctes("_all") + """,
later AS (SELECT * FROM fact_all WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM fact_first)),
refreshed AS (
  SELECT * FROM fact_first WHERE trip_id NOT IN (SELECT trip_id FROM later)
  UNION ALL
  SELECT * FROM later
)
"""
REFRESH_FACT_TRIPS_SQL = _REFRESH_CTES + "SELECT * FROM refreshed"

# Monthly revenue over the fact as the recurring runs leave it.
REFRESHED_ZONE_REVENUE_SQL = _REFRESH_CTES + revenue_select("refreshed")

# Trips of the full fact that a refresh over the 2019 fact leaves out: absent
# by trip_id and not later than the stored latest pickup (or without one).
LATE_ARRIVING_TRIPS_SQL = "WITH " + trip_ctes("_first", f"year({FILE_MONTH}) = 2019") + ",\n" + trip_ctes("_all") + """,
mark AS (SELECT max(pickup_datetime) AS m FROM fact_first),
skipped AS (
  SELECT a.* FROM fact_all a
  WHERE (SELECT m FROM mark) IS NOT NULL
    AND (a.pickup_datetime IS NULL OR a.pickup_datetime <= (SELECT m FROM mark))
    AND NOT EXISTS (SELECT 1 FROM fact_first f WHERE f.trip_id = a.trip_id)
)
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS late_trips, CAST(sum(total_amount) AS DECIMAL(38,3)) AS late_total_amount,
       (SELECT m FROM mark) AS high_water_mark
FROM skipped
GROUP BY 1, 2
"""

_UPSERT_CTES = "WITH " + trip_ctes("_t", f"{FILE_MONTH} <= DATE '2019-06-01'") + ",\n" + trip_ctes("_all") + """,
batch AS (SELECT * FROM fact_all
          WHERE pickup_datetime >= TIMESTAMP '2019-06-01 00:00:00' AND pickup_datetime < TIMESTAMP '2019-08-01 00:00:00')
"""

# Upsert of the June-July 2019 pickups into the fact of files 2019-01..06.
UPSERT_FACT_TRIPS_SQL = _UPSERT_CTES + """
SELECT * FROM fact_t WHERE trip_id NOT IN (SELECT trip_id FROM batch)
UNION ALL
SELECT * FROM batch
"""

# As the upsert, with the stored fact lacking the duration and payment label:
# those two columns move to the end and read NULL on the kept stored rows.
_FACT_HEAD = """trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, pickup_borough, pickup_zone,
       dropoff_location_id, dropoff_borough, dropoff_zone, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
       passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, payment_type"""
FACT_ADD_COLUMNS_SQL = _UPSERT_CTES + f"""
SELECT {_FACT_HEAD}, CAST(NULL AS BIGINT) AS trip_duration_minutes, CAST(NULL AS VARCHAR) AS payment_type_description
FROM fact_t WHERE trip_id NOT IN (SELECT trip_id FROM batch)
UNION ALL
SELECT {_FACT_HEAD}, trip_duration_minutes, payment_type_description FROM batch
"""


# Zone revenue measures rolled up to pickup boroughs; no borough reads 'Unknown'
# before grouping, so it joins the lookup's own 'Unknown' borough.
BOROUGH_MONTHLY_REVENUE_SQL = "WITH " + trip_ctes() + """,
bfact AS (SELECT * REPLACE (coalesce(pickup_borough, 'Unknown') AS pickup_borough) FROM fact)""" + revenue_select(
    "bfact", "pickup_borough", None)

# Trips and revenue per zone pair; a zone missing from the lookup reads 'Unknown Zone'.
ZONE_PAIR_TRIP_COUNTS_SQL = TRIP_FACT_CTES + """
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       service_type,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_amount
FROM fact
GROUP BY 1, 2, 3, 4
"""

# Share of trips per payment label within each pickup month and service.
PAYMENT_MIX_BY_MONTH_SQL = TRIP_FACT_CTES + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       service_type,
       payment_type_description,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', pickup_datetime) AS DATE), service_type)
         AS trip_share
FROM enriched
GROUP BY 1, 2, 3
"""

# Pickups, mean fare and mean tip per pickup hour of day and service.
TRIPS_BY_HOUR_OF_DAY_SQL = TRIP_FACT_CTES + """
SELECT hour(pickup_datetime) AS pickup_hour,
       service_type,
       count(*) AS pickups,
       CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare_amount,
       CAST(sum(tip_amount) AS DOUBLE) / count(tip_amount) AS avg_tip_amount
FROM fact
GROUP BY 1, 2
"""
