"""Projections and filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.functions.casts import safe_cast, strict_cast

# One output column: (name, source column, target type, lenient cast?)
ColumnSpec = tuple[str, str, T.DataType, bool]


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep a subset of columns; Parquet scans read only these."""
    return df.select(*cols)


def conform_columns(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    """Rename and cast to a canonical schema in one ``select``; unlisted columns drop."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, source, target, lenient in spec:
        out.append(safe_cast(F.col(source), target, types[source], lenient).alias(name))
    return df.select(*out)


def add_constants(df: DataFrame, values: Mapping[str, tuple[Any, T.DataType]]) -> DataFrame:
    """Add typed constant columns, such as a source tag or a default for a missing column."""
    return df.withColumns({name: F.lit(v).cast(t) for name, (v, t) in values.items()})


def stamp_filename(df: DataFrame, source: Column, name: str = "filename") -> DataFrame:
    """Record the source file on each row, as its name without a final ``.gz``."""
    return df.withColumn(name, F.regexp_replace(source, r"\.gz$", ""))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def _ts(value: Any) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value).cast(T.TimestampNTZType())
    if isinstance(value, dt.date):
        return F.lit(dt.datetime.combine(value, dt.time())).cast(T.TimestampNTZType())
    return F.lit(str(value)).cast(T.TimestampNTZType())


def time_range(col: str, start: Any, end: Any) -> Column:
    """Predicate for the half-open range ``[start, end)``; NULL times fall out."""
    return (F.col(col) >= _ts(start)) & (F.col(col) < _ts(end))


def filter_time_range(df: DataFrame, col: str, start: Any, end: Any) -> DataFrame:
    """Keep rows with ``start <= col < end``; pushed down to the Parquet scan."""
    return df.where(time_range(col, start, end))


_OPS: dict[str, Callable[[Column, Column], Column]] = {
    "=": lambda a, b: a == b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def filter_compare(df: DataFrame, predicates: Sequence[tuple[str, str, Any]]) -> DataFrame:
    """Keep rows meeting every ``(column, op, value)`` comparison (joined by AND)."""
    cond = F.lit(True)
    for col, op, value in predicates:
        cond = cond & _OPS[op](F.col(col), F.lit(value))
    return df.where(cond)


def dev_sample(df: DataFrame, target: str, col: str, start: Any, end: Any, dev_targets: Sequence[str] = ("dev",)) -> DataFrame:
    """On a development target keep only ``[start, end)`` of ``col``; otherwise keep all."""
    return filter_time_range(df, col, start, end) if target in dev_targets else df


def after_high_water_mark(df: DataFrame, target: DataFrame | None, col: str) -> DataFrame:
    """Rows strictly later than the target's latest ``col``.

    A missing or empty target gives no mark and every row passes (a first run).
    Nothing is later than a target whose rows all lack ``col``.
    The mark is one aggregate over the target, fetched as a scalar and pushed
    down into the batch's scan as a literal filter.
    """
    if target is None:
        return df
    mark, rows = target.agg(F.max(col), F.count(F.lit(1))).first()
    if not rows:
        return df
    return df.where(F.col(col) > F.lit(mark).cast(target.schema[col].dataType))


def filter_ilike(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-insensitive ``LIKE``."""
    return df.where(F.col(col).ilike(pattern))
