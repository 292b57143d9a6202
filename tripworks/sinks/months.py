"""Stored tables kept by calendar month, so that a change rewrites only the months it touches.

Each month lies in a folder of its own, and a table is a list of such folders.
Replacing a month writes a new folder and lists it instead of the old one.
Readers of the previous version keep theirs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.functions.timefns import month_start
from tripworks.sinks.tables import Warehouse

MONTH_FOLDER = "stored_month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def months_of(df: DataFrame, ts: str) -> set[dt.date | None]:
    """The months that ``ts`` falls in, None for rows without one; one small row each."""
    return {r[0] for r in df.select(month_start(F.col(ts)).alias("month")).distinct().collect()}


def in_months(ts: str, months: Iterable[dt.date | None]) -> Column:
    """Whether ``ts`` falls in one of ``months``, as ranges that a Parquet scan can skip row groups by."""
    months, ranges = set(months), []
    for month in sorted(m for m in months if m):
        after = (month + dt.timedelta(days=31)).replace(day=1)
        if ranges and ranges[-1][1] == month:
            ranges[-1][1] = after
        else:
            ranges.append([month, after])
    time = F.col(ts)
    tests = [(time >= F.lit(a).cast("timestamp_ntz")) & (time < F.lit(b).cast("timestamp_ntz")) for a, b in ranges]
    return F.coalesce(reduce(or_, tests, time.isNull() if None in months else F.lit(False)), F.lit(False))


def month_folders(w: Warehouse, name: str, df: DataFrame, ts: str) -> list[str]:
    """Write rows by month and return the new folders.

    Each task adds its rows to the folders of their months, so no row moves
    between tasks for it, and a busy month isn't left to one of them.
    """
    by_month = df.withColumn(MONTH_FOLDER, month_start(F.col(ts)))
    path = w.write(by_month, name, [MONTH_FOLDER])
    written = w.spark.read.schema(by_month.schema).parquet(path).select(MONTH_FOLDER).distinct().collect()
    return [f"{path}/{MONTH_FOLDER}={r[0] or _NO_MONTH}" for r in written]


def _kept_by_month(paths: list[str]) -> bool:
    return bool(paths) and all(f"/{MONTH_FOLDER}=" in p for p in paths)


def replace_months(w: Warehouse, name: str, df: DataFrame, ts: str, months: Iterable[dt.date | None] | None = None) -> DataFrame:
    """Replace ``months`` of a table by the rows of ``df``, which all fall in them; without ``months``, the whole table.

    A table not kept by month so far, or without some column of ``df``, is
    rewritten as a whole.  Its other rows read NULL in columns they lack.
    """
    before = w.current_paths(name)
    if months is None or not before:
        folders = month_folders(w, name, df, ts)
        return w.publish(name, folders) if folders else w.replace(df, name)
    table = w.table(name)
    if not _kept_by_month(before) or set(df.columns) != set(table.columns):
        return replace_months(w, name, table.where(~in_months(ts, months)).unionByName(df, allowMissingColumns=True), ts)
    gone = {f"{MONTH_FOLDER}={m or _NO_MONTH}" for m in months}
    kept = [p for p in before if p.rsplit("/", 1)[1] not in gone]
    folders = kept + month_folders(w, name, df.select(*table.columns), ts)
    return w.publish(name, folders) if folders else w.replace(df, name)


def append_months(w: Warehouse, name: str, df: DataFrame, ts: str) -> DataFrame:
    """Add rows to a table kept by month; its stored rows stay where they are, unless ``df`` brings new columns."""
    before = w.current_paths(name)
    if not before:
        return replace_months(w, name, df, ts)
    table = w.table(name)
    if not _kept_by_month(before) or set(df.columns) - set(table.columns):
        if df.isEmpty():
            return w.register(name, *before)
        return replace_months(w, name, table.unionByName(df, allowMissingColumns=True), ts)
    folders = month_folders(w, name, table.limit(0).unionByName(df, allowMissingColumns=True), ts)
    return w.publish(name, before + folders) if folders else w.register(name, *before)
