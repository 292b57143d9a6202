"""Partitioned and clustered table layouts."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.operators.relational import time_range


def write_partitioned_clustered(
    df: DataFrame,
    path: str,
    ts: str,
    cluster_by: list[str],
    partition_col: str = "dropoff_day",
    max_rows_per_file: int = 2_000_000,
) -> None:
    """Write ``df`` partitioned by the calendar date of ``ts`` and sorted by ``cluster_by``.

    A ``rebalance`` on the date lets adaptive execution size the write tasks
    from the data: small days share a task, and a busy day is split over
    several tasks instead of landing in one.  Each task sorts its rows by
    (date, cluster columns), so every file holds few dates and tight
    row-group statistics on the cluster columns.  NULL dates go to the default
    NULL partition.  ``mode('overwrite')`` replaces any earlier copy at ``path``.
    """
    dated = df.withColumn(partition_col, F.to_date(F.col(ts)))
    laid = dated.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *cluster_by)
    (laid.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(partition_col).parquet(path))


def date_partition_predicate(partition_col: str, start: dt.datetime, end: dt.datetime) -> Column:
    """Partition filter covering ``[start, end)`` of a timestamp: dates from
    ``date(start)`` to ``date(end - 1 microsecond)``."""
    last = end - dt.timedelta(microseconds=1)
    return (F.col(partition_col) >= F.lit(start.date())) & (F.col(partition_col) <= F.lit(last.date()))


def partition_glob(path: str, partition_col: str, start: dt.datetime, end: dt.datetime) -> str:
    """One path glob naming the date partitions of ``[start, end)``."""
    last = (end - dt.timedelta(microseconds=1)).date()
    days, day = [], start.date()
    while day <= last:
        days.append(day.isoformat())
        day += dt.timedelta(days=1)
    return f"{path.rstrip('/')}/{partition_col}={{{','.join(days)}}}"


def read_partitioned_range(
    spark: SparkSession, path: str, ts: str, start: dt.datetime, end: dt.datetime,
    partition_col: str = "dropoff_day", keep_partition_col: bool = False,
) -> DataFrame:
    """Rows of a date-partitioned table with ``ts`` in ``[start, end)``, reading
    only the partitions that can hold them.

    Only the in-range partition folders are listed (one glob, with the table
    root as ``basePath`` so the partition column is kept), so the cost does
    not grow with the table's history.  When no partition is in range the
    table root is read with the same filters, which yields no rows.
    """
    if end <= start:
        source = spark.read.parquet(path)
    else:
        try:
            source = spark.read.option("basePath", path).parquet(partition_glob(path, partition_col, start, end))
        except AnalysisException:
            source = spark.read.parquet(path)
    out = source.where(date_partition_predicate(partition_col, start, end)).where(time_range(ts, start, end))
    return out if keep_partition_col else out.drop(partition_col)


def read_partitioned(spark: SparkSession, path: str, partition_col: str = "dropoff_day") -> DataFrame:
    """All rows of a partitioned table, without the derived partition column."""
    return spark.read.parquet(path).drop(partition_col)
