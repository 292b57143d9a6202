"""Sorting with a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows under ``by``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and
    only those reach the final merge.
    """
    return df.orderBy(*by).limit(k)


def preview(df: DataFrame, max_rows: int = 20, flag: str = "more") -> DataFrame:
    """Up to ``max_rows`` rows plus a flag telling whether more rows exist.

    Reads at most ``max_rows + 1`` rows (a limit, never a scan of the whole
    table), counts them with a window over that small set, and keeps the first
    ``max_rows``.  Which rows come back is open.
    """
    head = df.limit(max_rows + 1).withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy()))
    return head.limit(max_rows).withColumn(flag, (F.col("__n") > max_rows)).drop("__n")
