"""File sources: Parquet and CSV scans, monthly file selection, per-file counts.

Monthly trip files are named ``<service>_tripdata_<YYYY>-<MM>.<ext>``.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_FILE = r"^([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})"


class MissingFileError(FileNotFoundError):
    """A requested monthly file is not present."""


def monthly_file_name(service: str, year: int, month: int, ext: str = ".csv.gz") -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}{ext}"


def file_month(name: Column) -> Column:
    """First day of the month named by a monthly file name."""
    return F.make_date(
        F.regexp_extract(name, MONTH_FILE, 2).cast(T.IntegerType()),
        F.regexp_extract(name, MONTH_FILE, 3).cast(T.IntegerType()),
        F.lit(1),
    )


def select_monthly_files(raw: DataFrame, service: str, years: Iterable[int], months: Iterable[int],
                         source_file: str = "source_file") -> DataFrame:
    """Rows of the chosen monthly files, tagged with ``file_month``.

    ``raw`` carries each row's file in ``source_file``.  A requested month with
    no file raises :class:`MissingFileError`; the presence check reads only
    the distinct file names.
    """
    wanted = [monthly_file_name(service, y, m) for y in years for m in months]
    present = {r[0] for r in raw.where(F.col(source_file).isin(wanted)).select(source_file).distinct().collect()}
    missing = [w for w in wanted if w not in present]
    if missing:
        raise MissingFileError(f"no file for {missing}")
    return raw.where(F.col(source_file).isin(wanted)).withColumn("file_month", file_month(F.col(source_file)))


_WHOLE = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}  # with their decimal digits
_TIMES = (T.DateType, T.TimestampNTZType, T.TimestampType)


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both: the wider number, a time for dates and times, else text."""
    if a == b:
        return a
    kinds = {type(a), type(b)}
    if kinds <= set(_WHOLE):
        return max(a, b, key=lambda t: _WHOLE[type(t)])
    if kinds <= {*_WHOLE, T.DecimalType}:
        whole, scale = zip(*((t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (_WHOLE[type(t)], 0)
                             for t in (a, b)), strict=True)
        return T.DecimalType(max(whole) + max(scale), max(scale)) if max(whole) + max(scale) <= 38 else T.DoubleType()
    if kinds <= {*_WHOLE, T.DecimalType, T.FloatType, T.DoubleType}:
        return T.DoubleType()
    if kinds <= set(_TIMES) and kinds != {T.TimestampNTZType, T.TimestampType}:
        return max(a, b, key=lambda t: _TIMES.index(type(t)))
    return T.StringType()


def scan_parquet_by_name(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files whose schemas drift into one table, aligned by column name.

    Files are grouped by schema (one footer read each); every group is one
    scan, cast to the unified types (the wider number, or text if either side
    is text) and unioned by name.  A column missing from a group reads NULL.
    Columns keep the order they have in the files; a column missing from some
    files is placed after the column it follows where it does appear.
    """
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for p in paths:
        schema = spark.read.parquet(p).schema
        groups.setdefault(schema.json(), (schema, []))[1].append(p)
    types: dict[str, T.DataType] = {}
    order: list[str] = []
    for schema, _ in groups.values():
        prev = None
        for f in schema.fields:
            types[f.name] = _wider(types[f.name], f.dataType) if f.name in types else f.dataType
            if f.name not in order:
                order.insert(order.index(prev) + 1 if prev is not None else 0, f.name)
            prev = f.name
    unified = {n: types[n] for n in order}
    frames = []
    for schema, files in groups.values():
        df = spark.read.schema(schema).parquet(*files)
        frames.append(df.select(*[
            (F.col(n).cast(t) if n in schema.fieldNames() else F.lit(None).cast(t)).alias(n) for n, t in unified.items()
        ]))
    return reduce(lambda a, b: a.unionByName(b), frames)


CSV_OPTIONS = {"header": "true", "enforceSchema": "true", "mode": "FAILFAST", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str) -> DataFrame:
    """CSV with a header line, fields mapped by position to ``schema``.

    Header names are ignored (``enforceSchema``); any field that does not parse
    as its column's type fails the load (``FAILFAST``).  Empty fields are NULL.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Column names in the first line of each CSV file, by file name, read in one job."""
    lines = spark.read.text(list(paths)).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("nth"), "value")
    rows = lines.groupBy("file_name").agg(F.min_by("value", "nth").alias("line")).collect()
    return {r["file_name"]: tuple(next(csv.reader([r["line"]]))) for r in rows}


def scan_csv_text(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Plain or gzip CSV with a header and these columns, as the text that is stored, with each row's ``source_file``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return scan_csv_typed(spark, paths, schema).select("*", F.col("_metadata.file_name").alias("source_file"))


_WHOLE_NUMBER = r"^[+-]?[0-9]++$"
_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$"
_BIGINT, _DOUBLE, _TIMESTAMP, _TEXT = 1, 2, 4, 8
_TYPES = {_BIGINT: "bigint", _DOUBLE: "double", _BIGINT | _DOUBLE: "double", _TIMESTAMP: "timestamp_ntz"}


def _kind(column: str) -> Column:
    """The narrowest type that a value reads as, as one bit; null for null."""
    c = F.col(f"`{column}`")
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(c.rlike(_WHOLE_NUMBER), F.when(c.try_cast("bigint").isNotNull(), _BIGINT).otherwise(_DOUBLE))
            .when(c.rlike(_NUMBER), _DOUBLE)
            .when(c.rlike(_TIME) & c.try_cast("timestamp_ntz").isNotNull(), _TIMESTAMP).otherwise(_TEXT))


def csv_kinds(text: DataFrame) -> DataFrame:
    """(source_file, columns): for each column, how many values are filled and a bit for each type among them.

    Every value is tested once, before the aggregation.
    """
    columns = [c for c in text.columns if c != "source_file"]
    kinds = text.select("source_file", *[_kind(c).alias(f"kind_{i}") for i, c in enumerate(columns)])
    seen = [F.struct(F.lit(c).alias("name"), F.count(f"kind_{i}").alias("filled"), F.bit_or(f"kind_{i}").alias("kinds")) for i, c in enumerate(columns)]
    return kinds.groupBy("source_file").agg(F.array(*seen).alias("columns"))


def infer_csv_types(texts: Sequence[DataFrame]) -> dict[str, dict[str, tuple[str, int]]]:
    """Each file's columns with the type that all its values have and how many are filled, in one job over all files.

    A column is bigint if every value is a whole number that fits, else double
    if all are numbers, timestamp_ntz if all are times, and else string.
    ``texts`` come from :func:`scan_csv_text`.  The counts add up over tasks, so
    large files are typed in parallel.  A file without rows isn't in the result.
    """
    return {r["source_file"]: {c["name"]: (_TYPES.get(c["kinds"], "string"), c["filled"]) for c in r["columns"]}
            for r in reduce(DataFrame.union, map(csv_kinds, texts)).collect()}


def count_rows_per_file(spark: SparkSession, paths: Sequence[str], header_lines: int = 1) -> DataFrame:
    """(file_name, rows): data lines per text file (header excluded), plus a grand
    total row with ``file_name`` NULL.

    Files are read as text, so blank lines count as the shell's line count
    would; gzip files are decompressed by the reader.
    """
    lines = spark.read.text(list(paths)).select(F.col("_metadata.file_name").alias("file_name"))
    per_file = lines.groupBy("file_name").agg((F.count(F.lit(1)) - header_lines).cast(T.LongType()).alias("rows"))
    total = per_file.agg(F.lit(None).cast(T.StringType()).alias("file_name"), F.sum("rows").cast(T.LongType()).alias("rows"))
    return per_file.unionByName(total)


def bytes_per_file(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file_name, bytes): uncompressed size of each text file.

    Each line contributes its UTF-8 length plus one newline byte, so gzip
    inputs report the size of their decompressed content.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths))
    return lines.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.sum(F.octet_length("value") + 1).cast(T.LongType()).alias("bytes")
    )
