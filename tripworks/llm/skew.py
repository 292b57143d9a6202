"""Joins with keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT = 10_000  # keys looked up in a broadcast table


def least_count(counts: DataFrame, n: str, rows: int) -> int:
    """The smallest ``n`` from which on the rows of ``counts`` are no more than ``rows``."""
    held, least = 0, 1
    for row in counts.groupBy(n).count().orderBy(F.desc(n)).toLocalIterator():
        held += row["count"]
        if held > rows:
            least = row[n] + 1
            break
    return least


def having(rows: DataFrame, counts: DataFrame, *keys: str) -> DataFrame:
    """``rows`` whose keys are in ``counts``, a stored table of distinct keys with ``n``, how many rows have them.

    Fewer than ``MAX_HOT`` keys can each hold more than one in ``MAX_HOT`` of
    the rows.  These are broadcast, so their rows stay where they are, and only
    those of the others are shuffled.  Null keys are in no table.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * MAX_HOT > total
    often, seldom = counts.where(hot).select(*keys), counts.where(~hot).select(*keys)
    found = rows.join(F.broadcast(often), list(keys), "left_semi")
    rest = rows.join(F.broadcast(often), list(keys), "left_anti").join(seldom, list(keys), "left_semi")
    return found.select(*rows.columns).union(rest.select(*rows.columns))
