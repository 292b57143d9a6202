"""Data-quality checks.

Each check returns its violations as rows, so an empty result means it
passes.  Counting variants (``*_count``) return one number per check and let
a suite run many checks over a table in a single aggregation pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



class ContractError(ValueError):
    """A table does not match its declared schema contract."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def null_count(col: str) -> Column:
    """Aggregate: number of rows where ``col`` is NULL."""
    return F.count_if(F.col(col).isNull()).cast(T.LongType())


def check_unique(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias(name))
        .where(F.col(name) > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[object], name: str = "occurrences") -> DataFrame:
    """Values outside ``values`` (NULL passes), with their counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias(name))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL foreign keys in ``child`` with no ``parent`` row, with their counts.

    Counts are pre-aggregated per key before the anti-join, so the join sees
    one row per distinct key rather than every child row.
    """
    keys = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast(T.LongType()).alias(name))
    parents = parent.select(F.col(field).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return keys.join(parents, keys[col] == parents["__pk"], "left_anti")


def check_unique_combination(df: DataFrame, cols: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Key combinations that occur more than once; NULLs group together."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast(T.LongType()).alias(name))
        .where(F.col(name) > 1)
    )


def freshness_status(age_hours: Column, warn_hours: float, error_hours: float) -> Column:
    """'error' above ``error_hours`` (or with no data), 'warn' above ``warn_hours``, else 'pass'."""
    return (
        F.when(age_hours.isNull() | (age_hours > error_hours), F.lit("error"))
        .when(age_hours > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def check_freshness(
    df: DataFrame,
    ts: str,
    as_of: dt.datetime,
    source: str,
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Grade the age of the newest ``ts`` at ``as_of`` as pass, warn or error.

    ``as_of`` is a parameter rather than the clock so results repeat.
    """
    as_of_col = F.lit(as_of).cast(T.TimestampNTZType())
    newest = df.agg(F.max(F.col(ts)).alias("max_loaded_at"))
    age = (F.unix_micros(as_of_col.cast(T.TimestampType())) - F.unix_micros(F.col("max_loaded_at").cast(T.TimestampType()))) / F.lit(3_600_000_000.0)
    return newest.select(
        F.lit(source).alias("source"),
        F.col("max_loaded_at"),
        age.cast(T.DoubleType()).alias("age_hours"),
    ).withColumn("status", freshness_status(F.col("age_hours"), warn_hours, error_hours))


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Refuse a table whose column names and types differ from ``contract``.

    Nullability is ignored.  On success the columns come back in contract order.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in contract.fields}
    missing = [n for n in want if n not in have]
    extra = [n for n in have if n not in want]
    wrong = [f"{n}: {have[n].simpleString()} != {t.simpleString()}" for n, t in want.items() if n in have and have[n] != t]
    if missing or extra or wrong:
        raise ContractError(f"contract mismatch; missing={missing} extra={extra} wrong_types={wrong}")
    return df.select(*[f.name for f in contract.fields])


def audit_load(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """Row count of each table, one row per table."""
    frames = [
        df.agg(F.count(F.lit(1)).cast(T.LongType()).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
