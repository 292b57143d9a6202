"""Incremental maintenance of the stored trip fact.

- :func:`refresh_fact` adds only trips picked up after the stored fact's
  latest pickup (a high-water mark).  The mark
  is strict and shared by both services: late or equal pickups wait for a
  full rebuild, and one far-future pickup blocks later loads.  A missing or
  empty table counts as a first run and is built whole.
- :func:`skipped_by_refresh` and :func:`skipped_summary` show the rows a
  refresh leaves out, so the size of that gap can be watched.
- :func:`upsert_fact` merges any batch on ``trip_id``: matches are replaced,
  the rest inserted, and batch columns the table lacks are appended.

The fact is kept by pickup month.  An upsert writes the months of its batch to
new folders and repoints the table name; the other months stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions.timefns import month_start
from tripworks.operators.joins import anti_join
from tripworks.operators.relational import after_high_water_mark
from tripworks.sinks.merge import merge_upsert
from tripworks.sinks.months import append_months, in_months, month_folders, months_of, replace_months
from tripworks.sinks.tables import Warehouse

FACT_KEY = "trip_id"


def upsert_fact(w: Warehouse, name: str, batch: DataFrame, key: str = FACT_KEY, ts: str = "pickup_datetime") -> DataFrame:
    """Merge ``batch`` into table ``name`` on ``key``; a missing table is created from the batch.

    ``key`` settles ``ts``, as the trip key does, so matches lie in the batch's
    own months.  Only these are read and written anew.
    """
    if not w.exists(name):
        return replace_months(w, name, batch, ts)
    stored = w.spark.read.schema(batch.schema).parquet(w.write(batch, f"{name}_batch"))  # the merge reads it twice
    months = months_of(stored, ts)
    return replace_months(w, name, merge_upsert(w.table(name).where(in_months(ts, months)), stored, key), ts, months)


def refresh_fact(w: Warehouse, name: str, fact: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Incremental run: add the rows of ``fact`` later than the table's latest ``ts``.

    The trip key contains the pickup time, so no such row has a match in the
    table.  They are appended, and stored rows aren't rewritten, unless
    ``fact`` has columns that the table lacks.  These are added to it.
    """
    if not w.exists(name) or w.table(name).isEmpty():
        return replace_months(w, name, fact, ts)
    return append_months(w, name, after_high_water_mark(fact, w.table(name), ts), ts)


def _mark(current: DataFrame, ts: str) -> F.Column | None:
    """The stored table's latest ``ts`` as a typed literal, or None when it has none."""
    mark = current.agg(F.max(ts)).first()[0]
    return None if mark is None else F.lit(mark).cast(current.schema[ts].dataType)


def skipped_by_refresh(current: DataFrame, fact: DataFrame, ts: str = "pickup_datetime",
                       key: str = FACT_KEY) -> DataFrame:
    """Rows of ``fact`` that :func:`refresh_fact` would leave out of ``current``.

    A refresh keeps only rows later than the stored table's latest ``ts``, so
    a row that is absent from the table (by ``key``) and not later than that
    mark, or has no ``ts`` at all, never arrives.  The mark is one scalar
    aggregate; the absence test is an anti-join on ``key``.  An empty table
    has no mark and skips nothing.
    """
    mark = _mark(current, ts)
    if mark is None:
        return fact.limit(0)
    return anti_join(fact.where(F.col(ts).isNull() | (F.col(ts) <= mark)), current.select(key), key)


def skipped_summary(current: DataFrame, fact: DataFrame, ts: str = "pickup_datetime",
                    key: str = FACT_KEY) -> DataFrame:
    """Per service and pickup month: trips and revenue a refresh skips, with the mark.

    The grouping is partial per task before the shuffle, so the result is
    one small row per (service, month) whatever the batch size.
    """
    mark = _mark(current, ts)
    skipped = skipped_by_refresh(current, fact, ts, key)
    summary = skipped.groupBy("service_type", month_start(F.col(ts)).alias("pickup_month")).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("late_trips"),
        F.sum("total_amount").cast(T.DecimalType(38, 3)).alias("late_total_amount"),
    )
    high = mark if mark is not None else F.lit(None).cast(current.schema[ts].dataType)
    return summary.withColumn("high_water_mark", high)


def backfill_fact(w: Warehouse, name: str, full: DataFrame, ts: str = "pickup_datetime", key: str = FACT_KEY) -> DataFrame:
    """Bring table ``name`` to what a full build gives: ``full``, and any trip that only the table has.

    Returns (service_type, pickup_month, trips_before, trips_added,
    trips_after).  A second backfill adds nothing.  The two are compared by a
    16-byte hash of ``key``.  Whole rows are written once and don't move for it.
    """
    def counted(df: DataFrame, as_name: str) -> DataFrame:
        return df.select("service_type", month_start(F.col(ts)).alias("pickup_month"), F.lit(as_name).alias("what"))

    def hashed(df: DataFrame) -> DataFrame:
        return df.withColumn("key_hash", F.unhex(F.md5(F.col(key).cast("string"))))

    before = w.table(name)
    rows = before.limit(0).unionByName(full, allowMissingColumns=True)
    folders = month_folders(w, name, rows, ts)
    built = w.spark.read.schema(rows.schema).parquet(*folders) if folders else rows.limit(0)
    new = hashed(built).select("service_type", ts, "key_hash", F.lit(True).alias("in_full"))
    old = hashed(before).select(F.col("key_hash").alias("old_hash"), F.lit(True).alias("in_table"))
    one_sided = new.join(old, F.col("key_hash") == F.col("old_hash"), "full").where("in_full IS NULL OR in_table IS NULL").drop("key_hash")
    compared = w.spark.read.schema(one_sided.schema).parquet(w.write(one_sided, f"{name}_compared"))
    added, only_before = compared.where("in_full"), compared.where("in_table")
    if not only_before.isEmpty():
        kept = hashed(before).join(only_before.select("old_hash"), F.col("key_hash").eqNullSafe(F.col("old_hash")), "left_semi")
        folders += month_folders(w, name, rows.limit(0).unionByName(kept.drop("key_hash"), allowMissingColumns=True), ts)
    after = w.spark.read.schema(rows.schema).parquet(*folders) if folders else built
    if folders:
        w.publish(name, folders)
    what = counted(before, "before").union(counted(added, "added")).union(counted(after, "after"))
    return what.groupBy("service_type", "pickup_month").agg(
        *[F.count_if(F.col("what") == step).alias(f"trips_{step}") for step in ("before", "added", "after")])
