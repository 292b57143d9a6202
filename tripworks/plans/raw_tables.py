"""Convert landed monthly trip files to columnar storage and build the raw tables.

Each monthly file becomes one Parquet partition folder (``file_month=YYYY-MM-01``)
under ``<root>/<service>``.  Months whose partition already exists are
skipped, so a rerun converts only newly landed months; a month missing from
both the landing feed and the output fails the job.  The raw table of each
service is then replaced by a by-name union of all its months.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.sinks.tables import EntryLog, Warehouse, read_if_present
from tripworks.sources.catalog import list_files
from tripworks.sources.files import MissingFileError, csv_headers, file_month, infer_csv_types, monthly_file_name, scan_csv_text, scan_parquet_by_name


FILE_FOLDER = "csv_file"


def month_list(years: list[int]) -> list[dt.date]:
    return [dt.date(y, m, 1) for y in years for m in range(1, 13)]


def converted_months(spark: SparkSession, out: str) -> set[dt.date]:
    """Months already present under ``out`` (from file paths; no data is read)."""
    stored = read_if_present(spark.read.parquet, spark, out)
    paths = [] if stored is None else stored.inputFiles()
    months = set()
    for p in paths:
        m = re.search(r"file_month=([0-9]{4})-([0-9]{2})-([0-9]{2})", p)
        if m:
            months.add(dt.date(int(m.group(1)), int(m.group(2)), 1))
    return months


def convert_months(spark: SparkSession, feed: DataFrame, service: str, out: str, years: list[int],
                   source_file: str = "source_file") -> DataFrame:
    """Write each missing month of ``feed`` as one Parquet partition; return
    (service, file_month, row_count) for the months converted now."""
    wanted = month_list(years)
    done = converted_months(spark, out)
    todo = [m for m in wanted if m not in done]
    tagged = feed.withColumn("file_month", file_month(F.col(source_file)))
    todo_rows = tagged.where(F.col("file_month").isin(todo)) if todo else tagged.limit(0)
    counts = (todo_rows.groupBy("file_month").agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count"))
              .collect() if todo else [])
    landed = {r["file_month"]: r["row_count"] for r in counts}
    missing = [m for m in todo if m not in landed]
    if missing:
        raise MissingFileError(f"{service}: no file for months {[m.isoformat()[:7] for m in missing]}")
    if todo:
        # No shuffle before the write: a month's rows arrive spread over many
        # scan tasks and each task writes its share into the month's folder,
        # so a large month never lands in a single task.
        (todo_rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_month").parquet(out))
    rows = [(service, m, int(landed[m])) for m in todo]
    return spark.createDataFrame(rows, "service string, file_month date, row_count bigint")


def build_raw_tables(spark: SparkSession, feeds: dict[str, DataFrame], root: str, warehouse: Warehouse,
                     years: list[int]) -> DataFrame:
    """Convert every service's months, then replace ``<schema>.<service>_tripdata``
    with all its months aligned by column name."""
    reports = []
    for service, feed in feeds.items():
        out = f"{root.rstrip('/')}/{service}"
        reports.append(convert_months(spark, feed, service, out, years))
        month_dirs = [f"{out}/file_month={m.isoformat()}" for m in month_list(years)]
        warehouse.replace(scan_parquet_by_name(spark, month_dirs), f"{service}_tripdata")
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def convert_csv(spark: SparkSession, landed: dict[str, str], out: str) -> dict[str, dict]:
    """Write CSV files (path by name) as Parquet, one folder each, with types that follow from their values.

    Files with the same columns and types are written in one step.  Returns
    each file's folder, None if it has no rows, and its columns in the file's
    order, each with its type (bigint, double, timestamp_ntz or string) and its
    number of filled values.
    """
    if not landed:
        return {}
    named = {path.rsplit("/", 1)[-1]: name for name, path in landed.items()}
    headers: dict[tuple[str, ...], list[str]] = {}
    for file, columns in csv_headers(spark, list(landed.values())).items():
        headers.setdefault(columns, []).append(landed[named[file]])
    texts = {columns: scan_csv_text(spark, paths, columns) for columns, paths in headers.items()}
    found = infer_csv_types(list(texts.values()))
    done, alike = {}, {}
    for columns, paths in headers.items():
        for file in (path.rsplit("/", 1)[-1] for path in paths):
            types = found.get(file) or dict.fromkeys(columns, ("string", 0))
            done[named[file]] = {"path": None, "columns": {c: list(types[c]) for c in columns}}
            if file in found:
                alike.setdefault((columns, tuple(types[c][0] for c in columns)), []).append(file)
    for (columns, types), files in alike.items():
        folder = f"{out}/{uuid.uuid4().hex}"
        typed = [F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(columns, types, strict=True)]
        (texts[columns].where(F.col("source_file").isin(files)).select(*typed, F.col("source_file").alias(FILE_FOLDER))
         .write.partitionBy(FILE_FOLDER).parquet(folder))
        for file in files:
            done[named[file]]["path"] = f"{folder}/{FILE_FOLDER}={file}"
    return done


def common_type(types: set[str]) -> str:
    """The type of a column whose files have ``types``: whole numbers among others are numbers, other mixes text."""
    if len(types) == 1:
        return next(iter(types))
    return "double" if types == {"bigint", "double"} else "string"


def build_from_csv(w: Warehouse, landing: str, service: str, years: list[int]) -> DataFrame:
    """Convert the landed CSV files of ``years`` and replace ``<service>_tripdata`` with all of them.

    Files converted by an earlier run are skipped; a missing month fails the
    job.  Columns match by name; files in which a column is empty have no say
    in its type.  Returns (table_name, column_name, data_type, filled_rows).
    """
    log = EntryLog(w.spark, f"{w.root}/converted/{service}/_log")
    done = {file["file"]: file for entry in log.entries() for file in entry["files"]}
    landed = {r["file_name"].removesuffix(".gz"): r["path"] for r in list_files(w.spark, landing, f"{service}_tripdata_*.csv*").collect()}
    wanted = [monthly_file_name(service, m.year, m.month, ".csv") for m in month_list(years)]
    if missing := [name for name in wanted if name not in done and name not in landed]:
        raise MissingFileError(f"no file for {missing}")
    new = convert_csv(w.spark, {name: landed[name] for name in wanted if name not in done}, f"{w.root}/converted/{service}")
    for name, entry in new.items():
        done[name] = {"file": name} | entry
    if new:
        log.add(files=[done[name] for name in new])
    files = [done[name] for name in wanted]
    columns = dict.fromkeys(c for f in files for c in f["columns"])
    for c in columns:
        seen = {f["columns"][c][0] for f in files if c in f["columns"] and f["columns"][c][1]}
        columns[c] = common_type(seen or {"string"})
    alike: dict[str, list[str]] = {}  # files with the same schema are one scan
    for f in files:
        schema = ", ".join(f"`{c}` {t}" for c, (t, _) in f["columns"].items())
        alike.setdefault(schema, []).extend([f["path"]] if f["path"] else [])
    frames = [(w.spark.read.schema(schema).parquet(*paths) if paths else w.spark.createDataFrame([], schema)) for schema, paths in alike.items()]
    frames = [df.select(*[F.col(f"`{c}`").cast(columns[c]).alias(c) for c in df.columns]) for df in frames]
    table = f"{service}_tripdata"
    w.replace(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).select(*[f"`{c}`" for c in columns]), table)
    rows = [(table, c, t, sum(f["columns"][c][1] for f in files if c in f["columns"])) for c, t in columns.items()]
    return w.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, filled_rows bigint")
