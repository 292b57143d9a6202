"""Reference SQL (DuckDB dialect) for the ride feed over the ``ride_pages``
view: the feed ends at the first page that is absent or holds ``[]``, and a
page stored twice counts once (when the two copies differ, the smaller body
text is kept)."""

_RECORD = (
    '[{"vendor_name": "VARCHAR", "Trip_Pickup_DateTime": "VARCHAR", "Trip_Dropoff_DateTime": "VARCHAR", '
    '"Passenger_Count": "BIGINT", "Trip_Distance": "DOUBLE", "Payment_Type": "VARCHAR", "Fare_Amt": "DOUBLE", '
    '"surcharge": "DOUBLE", "Tip_Amt": "DOUBLE", "Tolls_Amt": "DOUBLE", "Total_Amt": "DOUBLE"}]'
)

RIDE_COLUMNS = """r.vendor_name AS vendor_name,
         strptime(r.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
         strptime(r.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
         r.Passenger_Count AS passenger_count, r.Trip_Distance AS trip_distance, r.Payment_Type AS payment_type,
         r.Fare_Amt AS fare_amt, r.surcharge AS surcharge, r.Tip_Amt AS tip_amt, r.Tolls_Amt AS tolls_amt,
         r.Total_Amt AS total_amt"""

RIDES_CTES = f"""
WITH pages AS (SELECT page, min(body) AS body FROM ride_pages GROUP BY page),
stops AS (
  SELECT page AS stop FROM pages WHERE regexp_replace(body, '\\s', '', 'g') = '[]'
  UNION ALL
  SELECT page + 1 FROM pages WHERE page + 1 NOT IN (SELECT page FROM pages)
  UNION ALL
  SELECT 1 WHERE 1 NOT IN (SELECT page FROM pages)
),
feed AS (SELECT * FROM pages WHERE page < (SELECT min(stop) FROM stops)),
records AS (SELECT page, unnest(from_json(body, '{_RECORD}')) AS r FROM feed),
rides AS (
  SELECT {RIDE_COLUMNS}
  FROM records
)
"""

LOAD_API_RIDES_SQL = RIDES_CTES + "SELECT * FROM rides"

RIDE_DATE_RANGE_SQL = RIDES_CTES + \
    "SELECT min(trip_pickup_date_time) AS start_date, max(trip_pickup_date_time) AS end_date FROM rides"

CREDIT_CARD_SHARE_SQL = RIDES_CTES + """
SELECT CASE WHEN count(*) > 0 THEN
         CAST(round(CAST(count(*) FILTER (WHERE payment_type ILIKE '%credit%') AS DECIMAL(38,0)) * 100 / count(*), 2) AS DOUBLE)
       END AS credit_card_pct
FROM rides
"""

TOTAL_TIPS_SQL = RIDES_CTES + "SELECT round(sum(tip_amt), 2) AS total_tips FROM rides"
