"""Schemas of the raw feeds, the lookups and the warehouse models.

Raw feeds keep the column names and load types of the monthly trip files.
Money and distance become ``decimal(18,3)`` in the warehouse so that sums
are exact; identifiers and codes become ``int``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)
MONEY_SUM = T.DecimalType(38, 3)
S, I, L, D, TS, DT = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()
)


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The yellow monthly file: 18 columns in file order.
YELLOW_RAW_FIELDS = [
    ("VendorID", S), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", I), ("trip_distance", D), ("RatecodeID", S), ("store_and_fwd_flag", S),
    ("PULocationID", S), ("DOLocationID", S), ("payment_type", I), ("fare_amount", D),
    ("extra", D), ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D),
    ("improvement_surcharge", D), ("total_amount", D), ("congestion_surcharge", D),
]

# The green monthly file: 20 columns in file order.
GREEN_RAW_FIELDS = [
    ("VendorID", S), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", S), ("RatecodeID", S), ("PULocationID", S), ("DOLocationID", S),
    ("passenger_count", I), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("ehail_fee", D),
    ("improvement_surcharge", D), ("total_amount", D), ("payment_type", I), ("trip_type", I),
    ("congestion_surcharge", D),
]

YELLOW_RAW = struct(YELLOW_RAW_FIELDS)
GREEN_RAW = struct(GREEN_RAW_FIELDS)
RAW_FIELDS = {"yellow": YELLOW_RAW_FIELDS, "green": GREEN_RAW_FIELDS}

# Per service: raw pickup and dropoff column names.
PICKUP_COL = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COL = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}

# Staged green trips: 19 canonical columns in model order.
STAGED_GREEN_FIELDS = [
    ("vendor_id", I), ("rate_code_id", I), ("pickup_location_id", I), ("dropoff_location_id", I),
    ("pickup_datetime", TS), ("dropoff_datetime", TS), ("store_and_fwd_flag", S),
    ("passenger_count", I), ("trip_distance", MONEY), ("trip_type", I), ("fare_amount", MONEY),
    ("extra", MONEY), ("mta_tax", MONEY), ("tip_amount", MONEY), ("tolls_amount", MONEY),
    ("ehail_fee", MONEY), ("improvement_surcharge", MONEY), ("total_amount", MONEY),
    ("payment_type", I),
]
# Staged yellow trips: the green columns without trip_type and ehail_fee.
STAGED_YELLOW_FIELDS = [f for f in STAGED_GREEN_FIELDS if f[0] not in ("trip_type", "ehail_fee")]

UNIONED_FIELDS = STAGED_GREEN_FIELDS + [("service_type", S)]

ENRICHED_FIELDS = [
    ("trip_id", S), ("vendor_id", I), ("service_type", S), ("rate_code_id", I),
    ("pickup_location_id", I), ("dropoff_location_id", I), ("pickup_datetime", TS),
    ("dropoff_datetime", TS), ("store_and_fwd_flag", S), ("passenger_count", I),
    ("trip_distance", MONEY), ("trip_type", I), ("fare_amount", MONEY), ("extra", MONEY),
    ("mta_tax", MONEY), ("tip_amount", MONEY), ("tolls_amount", MONEY), ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY), ("total_amount", MONEY), ("payment_type", I),
    ("payment_type_description", S),
]

# The trip fact contract: 27 columns, in this order, with these types.
FACT_FIELDS = [
    ("trip_id", S), ("vendor_id", I), ("service_type", S), ("rate_code_id", I),
    ("pickup_location_id", I), ("pickup_borough", S), ("pickup_zone", S),
    ("dropoff_location_id", I), ("dropoff_borough", S), ("dropoff_zone", S),
    ("pickup_datetime", TS), ("dropoff_datetime", TS), ("store_and_fwd_flag", S),
    ("passenger_count", I), ("trip_distance", MONEY), ("trip_type", I),
    ("trip_duration_minutes", L), ("fare_amount", MONEY), ("extra", MONEY), ("mta_tax", MONEY),
    ("tip_amount", MONEY), ("tolls_amount", MONEY), ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY), ("total_amount", MONEY), ("payment_type", I),
    ("payment_type_description", S),
]
FACT_CONTRACT = struct(FACT_FIELDS)

ZONE_DIM_FIELDS = [("location_id", I), ("borough", S), ("zone", S), ("service_zone", S)]
VENDOR_DIM_FIELDS = [("vendor_id", I), ("vendor_name", S)]

# Amount columns summed by the monthly revenue report, with their output names.
REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
]

# Columns hashed by the monthly loader's row fingerprint, per service.
FINGERPRINT_COLS = {
    service: ["VendorID", PICKUP_COL[service], DROPOFF_COL[service], "PULocationID",
              "DOLocationID", "fare_amount", "trip_distance"]
    for service in ("yellow", "green")
}

# Loaded monthly tables put the fingerprint and file name in front of the raw columns.
LOADED_FIELDS = {
    service: [("unique_row_id", S), ("filename", S)] + fields
    for service, fields in RAW_FIELDS.items()
}

# Records of the paged ride feed, keyed as the feed writes them.
RIDE_RECORD_FIELDS = [
    ("vendor_name", S), ("Trip_Pickup_DateTime", S), ("Trip_Dropoff_DateTime", S),
    ("Passenger_Count", L), ("Trip_Distance", D), ("Rate_Code", S), ("store_and_forward", S),
    ("Payment_Type", S), ("Fare_Amt", D), ("surcharge", D), ("mta_tax", D), ("Tip_Amt", D),
    ("Tolls_Amt", D), ("Total_Amt", D),
]
RIDE_RECORD = struct(RIDE_RECORD_FIELDS)
