"""Column functions: casts, text forms, hashes, durations and code maps."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions.casts import safe_cast, to_money, whole_number_int, whole_number_or_null
from tripworks.functions.codes import map_codes, vendor_name
from tripworks.functions.hashing import double_text, row_fingerprint, surrogate_key, timestamp_text
from tripworks.functions.timefns import duration_minutes, month_start
from tripworks.plans.rides import snake_case
from tripworks.session import configure


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_whole_number_accepts_trailing_zero_fraction(spark):
    df = one_col(spark, ["2", "2.0", " 7 ", "-3", "10.00", None], T.StringType())
    got = [r[0] for r in df.select(whole_number_int(F.col("v"))).collect()]
    assert got == [2, 2, 7, -3, 10, None]


def test_whole_number_rejects_other_text(spark):
    df = one_col(spark, ["1", "x"], T.StringType())
    with pytest.raises(Exception, match="not a whole number"):
        df.select(whole_number_int(F.col("v"))).collect()
    df = one_col(spark, ["2.5"], T.StringType())
    with pytest.raises(Exception):
        df.select(whole_number_int(F.col("v"))).collect()


def test_whole_number_or_null(spark):
    df = one_col(spark, ["74", "74.0", "x", None], T.StringType())
    assert [r[0] for r in df.select(whole_number_or_null(F.col("v"))).collect()] == [74, 74, None, None]


def test_lenient_cast_needs_plain_integer_literal(spark):
    df = one_col(spark, ["2", "2.0", "x", None], T.StringType())
    got = [r[0] for r in df.select(safe_cast(F.col("v"), T.IntegerType(), T.StringType(), True)).collect()]
    assert got == [2, None, None, None]


def test_money_rounds_half_away_from_zero(spark):
    df = one_col(spark, [1.0005, -1.0005, 2.5, None], T.DoubleType())
    got = [r[0] for r in df.select(to_money(F.col("v"), T.DoubleType())).collect()]
    assert [None if g is None else str(g) for g in got] == ["1.001", "-1.001", "2.500", None]


@pytest.mark.parametrize("value,text", [
    (7.0, "7"), (52.5, "52.5"), (-0.0, "-0"), (0.0, "0"), (12345678.5, "12345678.5"),
    (0.0005, "0.0005"), (1e22, "10000000000000000000000"), (-2.25, "-2.25"), (0.1, "0.1"),
])
def test_double_text(spark, value, text):
    df = one_col(spark, [value], T.DoubleType())
    assert df.select(double_text(F.col("v"))).first()[0] == text


def test_timestamp_text(spark):
    df = one_col(spark, [dt.datetime(2019, 1, 1, 10, 0, 59), dt.datetime(2019, 1, 1, 10, 0, 59, 120000), None],
                 T.TimestampNTZType())
    got = [r[0] for r in df.select(timestamp_text(F.col("v"))).collect()]
    assert got == ["2019-01-01 10:00:59", "2019-01-01 10:00:59.120000", None]


def test_surrogate_key_matches_hand_computed_md5(spark):
    schema = "vendor_id int, pickup_datetime timestamp_ntz, pickup_location_id int, service_type string"
    df = spark.createDataFrame([(1, dt.datetime(2019, 1, 1, 10, 0, 59), 74, "Green"), (None, None, 74, "Green")], schema)
    cols = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]
    got = [r[0] for r in df.select(surrogate_key(df, cols)).collect()]
    nul = "_dbt_utils_surrogate_key_null_"
    assert got == [
        hashlib.md5(b"1-2019-01-01 10:00:59-74-Green").hexdigest(),
        hashlib.md5(f"{nul}-{nul}-74-Green".encode()).hexdigest(),
    ]


def test_row_fingerprint_has_no_separator(spark):
    schema = "VendorID string, a string, b string, fare double"
    df = spark.createDataFrame([("2.0", "1", "23", 7.0), ("2.0", "12", "3", 7.0), (None, "1", None, -0.0)], schema)
    got = [r[0] for r in df.select(row_fingerprint(df, ["VendorID", "a", "b", "fare"])).collect()]
    assert got[0] == got[1] == hashlib.md5(b"2.01237").hexdigest()
    assert got[2] == hashlib.md5(b"1-0").hexdigest()


def test_duration_counts_minute_boundaries(spark):
    schema = "s timestamp_ntz, e timestamp_ntz"
    rows = [
        (dt.datetime(2019, 1, 1, 10, 0, 59), dt.datetime(2019, 1, 1, 10, 1, 1)),
        (dt.datetime(2019, 1, 1, 10, 0, 0), dt.datetime(2019, 1, 1, 10, 0, 59)),
        (dt.datetime(2019, 1, 1, 10, 5, 1), dt.datetime(2019, 1, 1, 10, 2, 59)),
        (dt.datetime(2019, 1, 1, 23, 59, 0), dt.datetime(2019, 1, 2, 0, 1, 0)),
        (None, dt.datetime(2019, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(duration_minutes(F.col("s"), F.col("e"))).collect()]
    assert got == [1, 0, -3, 2, None]


def test_month_start(spark):
    df = one_col(spark, [dt.datetime(2019, 11, 18, 23, 59, 59), None], T.TimestampNTZType())
    assert [r[0] for r in df.select(month_start(F.col("v"))).collect()] == [dt.date(2019, 11, 1), None]


def test_vendor_names_have_no_else(spark):
    df = one_col(spark, [1, 2, 4, 5, None], T.IntegerType())
    got = [r[0] for r in df.select(vendor_name(F.col("v"))).collect()]
    assert got == ["Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]
    assert df.select(map_codes(F.col("v"), {1: "a"})).first()[0] == "a"


def test_snake_case():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("Passenger_Count") == "passenger_count"
    assert snake_case("vendor_name") == "vendor_name"
    assert snake_case("Fare_Amt") == "fare_amt"


def test_long_expressions_stay_in_methods_that_the_jvm_compiles(spark):
    configure(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
