"""Stored tables under one shared root.

A :class:`Warehouse` keeps each table as a set of Parquet folders below its root
and publishes it in the session catalog as the view ``<schema>.<name>``, so SQL
users and later jobs find it by name.  Opened again on the same root, it has
the same tables.

Which folders make up a table is recorded in an append-only log, one small file
per version, written after the data has been committed.  The newest entry wins.
A crash before it leaves the previous version current, and readers of a
version are never disturbed by the next one.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers and writers find them."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def read_if_present(load, spark: SparkSession, path: str) -> DataFrame | None:
    """``load(path)``, or None when nothing has been written there."""
    files, place = _located(spark, path)
    return load(path) if files.exists(place) else None


class EntryLog:
    """Small JSON records in the order they were added, one file each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> list[dict]:
        rows = read_if_present(self.spark.read.schema("at string, entry string").json, self.spark, self.path)
        return [] if rows is None else [json.loads(r["entry"]) for r in sorted(rows.collect(), key=lambda r: r["at"])]

    def add(self, **entry) -> None:
        at = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        # One literal row built on the JVM, so no Python data is shipped for it.
        row = self.spark.range(1).select(F.lit(at).alias("at"), F.lit(json.dumps(entry)).alias("entry"))
        row.coalesce(1).write.mode("append").json(self.path)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def one_pattern(paths: Sequence[str]) -> str:
    """One path that names all of ``paths``, so that a table is a single scan however many folders it has."""
    if len(paths) == 1:
        return paths[0]
    shared = os.path.commonprefix(paths)
    shared = shared[: shared.rfind("/") + 1]
    return f"{shared}{{{','.join(p.removeprefix(shared) for p in paths)}}}"


class Warehouse:
    """Named Parquet tables under ``root``, published in schema ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "prod"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}")

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def _log(self, name: str) -> EntryLog:
        return EntryLog(self.spark, f"{self.root}/{self.schema}/_versions/{name}")

    def current_paths(self, name: str) -> list[str]:
        """Folders of the newest committed version of ``name``; none if it has never been written."""
        entries = self._log(name).entries()
        return entries[-1]["paths"] if entries else []

    def exists(self, name: str) -> bool:
        return bool(self.current_paths(name))

    def table(self, name: str) -> DataFrame:
        paths = self.current_paths(name)
        if not paths:
            raise LookupError(f"no table {self.qualified(name)} under {self.root}")
        return self.spark.read.parquet(*paths)

    def register(self, name: str, *paths: str) -> DataFrame:
        """Publish Parquet folders as the view ``name``, in one step.

        A view of that name is replaced.  A table that this warehouse didn't
        make is left alone, and the call fails.
        """
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quote(self.qualified(name))} AS SELECT * FROM parquet.`{one_pattern(paths)}`")
        return self.spark.table(self.qualified(name))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write rows to a new folder for table ``name``, which doesn't belong to it until published."""
        path = f"{self.root}/{self.schema}/{name}__v{uuid.uuid4().hex[:10]}"
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path

    def publish(self, name: str, paths: list[str]) -> DataFrame:
        """Make these folders the new version of ``name``."""
        self._log(name).add(paths=paths)
        return self.register(name, *paths)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh: write ``df`` as the new content of ``name`` and return the stored table."""
        return self.publish(name, [self.write(df, name, partition_by)])

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows without rewriting those the table has, unless ``df`` brings new columns; no rows add no folder."""
        before = self.current_paths(name)
        if not before:
            return self.replace(df, name)
        table = self.table(name)
        if set(df.columns) - set(table.columns):
            return self.replace(table.unionByName(df, allowMissingColumns=True), name)
        path = self.write(table.limit(0).unionByName(df, allowMissingColumns=True), name)
        if self.spark.read.schema(table.schema).parquet(path).isEmpty():
            files, place = _located(self.spark, path)
            files.delete(place, True)  # written just above
            return self.register(name, *before)
        return self.publish(name, [*before, path])

    def view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a transform by name without storing rows."""
        df.createOrReplaceTempView(name)
        return df
