"""Aggregates.  All run as partial (map-side) plus final hash aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_rows(df: DataFrame, name: str = "records") -> DataFrame:
    """Global row count, as one row."""
    return df.agg(F.count(F.lit(1)).cast(T.LongType()).alias(name))


def count_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact distinct count of non-NULL values.

    Planned as a two-level aggregation (distinct values first, then a count),
    so no single task sees all values.
    """
    return df.agg(F.count_distinct(F.col(col)).cast(T.LongType()).alias(name))


def approx_count_distinct(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL count (relative error ``rsd``)."""
    return df.agg(F.approx_count_distinct(F.col(col), rsd).cast(T.LongType()).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct value combinations, with NULL kept as a value."""
    return df.select(*cols).distinct()


def group_max(df: DataFrame, keys: Sequence[Column | str], col: Column | str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.max(col).alias(name))


def group_sum(df: DataFrame, keys: Sequence[Column | str], col: Column | str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias(name))


def exact_mean(col: Column | str) -> Column:
    """Mean of non-NULL values as a double, from an exact sum; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast(T.DoubleType()), F.count(c))


def group_measures(
    df: DataFrame,
    keys: Sequence[Column | str],
    sums: Sequence[tuple[str, str]] = (),
    counts: Sequence[str] = (),
    means: Sequence[tuple[str, str]] = (),
    sum_type: T.DataType | None = None,
) -> DataFrame:
    """Sums, row counts and means per key in one aggregation.

    NULLs are skipped and an all-NULL sum is NULL.  ``sum_type`` fixes the
    result type of the sums (exact decimal sums widen by ten digits otherwise).
    """
    aggs = []
    for col, name in sums:
        s = F.sum(F.col(col))
        aggs.append((s.cast(sum_type) if sum_type is not None else s).alias(name))
    aggs += [F.count(F.lit(1)).cast(T.LongType()).alias(name) for name in counts]
    aggs += [exact_mean(col).alias(name) for col, name in means]
    return df.groupBy(*keys).agg(*aggs)


def value_range(df: DataFrame, col: str, min_name: str = "min", max_name: str = "max") -> DataFrame:
    """Global minimum and maximum, ignoring NULLs."""
    return df.agg(F.min(col).alias(min_name), F.max(col).alias(max_name))


def conditional_share(df: DataFrame, predicate: Column, name: str, places: int = 2) -> DataFrame:
    """Percentage of all rows that match ``predicate``, to ``places`` decimals.

    Rows where the predicate is NULL count in the denominator.  The ratio is
    kept exact as a decimal and rounded half away from zero; an empty input
    gives NULL.
    """
    hits = F.count_if(F.coalesce(predicate, F.lit(False))).cast(T.DecimalType(38, 0))
    total = F.count(F.lit(1)).cast(T.DecimalType(38, 0))
    pct = F.try_divide(hits * F.lit(100), total)
    return df.agg(F.round(pct, places).cast(T.DoubleType()).alias(name))


def rounded_total(df: DataFrame, col: str, name: str, places: int = 2) -> DataFrame:
    """Exact decimal sum of a double column, rounded half away from zero."""
    exact = F.sum(F.col(col).cast(T.DecimalType(28, 10)))
    return df.agg(F.round(exact, places).cast(T.DoubleType()).alias(name))
