"""Keep-first deduplication: one row per key under an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], tie_break: bool = True) -> DataFrame:
    """Keep the first row per key combination, ordering by ``order_by``
    ascending with NULLs last.

    NULL keys form their own group.  With ``tie_break`` the remaining columns
    (in table order, ascending, NULLs last) settle ties, so reruns and task
    retries keep the same row.  Each task keeps only its own first row of a key
    before the shuffle, so a key that holds a large share of the table costs
    one row per task.
    """
    order = list(order_by)
    if tie_break:
        order += [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
