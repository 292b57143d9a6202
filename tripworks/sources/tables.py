"""Read the landed trip tables from a data folder.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``):
the raw yellow and green trip feeds, the zone and payment lookups and the
paged ride feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("yellow_trips", "green_trips", "taxi_zones", "payment_codes", "ride_pages")
FEED_TABLE = {"yellow": "yellow_trips", "green": "green_trips"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, read lazily; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """The raw trip feed of ``service`` ('yellow' or 'green')."""
    return read_table(spark, data_dir, FEED_TABLE[service])
