"""Reference SQL of the demand reports, for DuckDB over the landed tables."""

from tripworks.plans.warehouse_sql import TRIP_FACT_CTES

DAILY_ZONE_DEMAND_SQL = TRIP_FACT_CTES + """,
counted AS (
    SELECT service_type, pickup_location_id, CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS n
    FROM fact GROUP BY ALL
),
days AS (
    SELECT s.service_type, z.location_id, z.zone, CAST(d.d AS DATE) AS pickup_day
    FROM (VALUES ('Green'), ('Yellow')) s(service_type),
         (SELECT CAST(locationid AS INTEGER) AS location_id, min(zone) AS zone
          FROM taxi_zones WHERE locationid IS NOT NULL GROUP BY 1) z,
         range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 1 DAY) d(d)
)
SELECT service_type, location_id, zone, pickup_day,
       coalesce((SELECT n FROM counted c WHERE c.service_type = days.service_type
                 AND c.pickup_location_id = days.location_id AND c.pickup_day = days.pickup_day), 0) AS trips,
       CASE WHEN pickup_day >= DATE '2019-01-29' THEN
           coalesce((SELECT sum(n) FROM counted c WHERE c.service_type = days.service_type
                     AND c.pickup_location_id = days.location_id
                     AND days.pickup_day - c.pickup_day IN (7, 14, 21, 28)), 0) / 4.0::DOUBLE END AS expected_trips
FROM days
"""

PEAK_TRIPS_UNDER_WAY_SQL = TRIP_FACT_CTES + """,
trip AS (
    SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d FROM fact WHERE dropoff_datetime > pickup_datetime
),
change AS (
    SELECT service_type, p AS moment, 1 AS n FROM trip
    UNION ALL SELECT service_type, d, -1 FROM trip
    UNION ALL SELECT DISTINCT service_type, date_trunc('day', p)::TIMESTAMP, 0 FROM trip
),
under_way AS (
    SELECT DISTINCT service_type, moment, sum(n) OVER (PARTITION BY service_type ORDER BY moment) AS n FROM change
)
SELECT service_type, CAST(moment AS DATE) AS trip_day, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at
FROM under_way
WHERE (service_type, CAST(moment AS DATE)) IN (SELECT (service_type, CAST(p AS DATE)) FROM trip)
QUALIFY row_number() OVER (PARTITION BY service_type, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""
