"""Joins to lookups and dimensions.

No join carries a broadcast hint.  Spark knows the size in bytes of a lookup's
files, broadcasts it below the session's threshold and shuffles above it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _role(dim: DataFrame, key: str, prefix: str, cols: Sequence[str]) -> DataFrame:
    return dim.select(F.col(key).alias(f"__{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in cols])


def join_roles(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Sequence[tuple[str, str]],
    cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` pairs a fact column with a prefix, e.g. ``("pickup_location_id",
    "pickup_")``; the dimension's ``cols`` come back as ``pickup_borough`` and
    so on.  ``how='left'`` keeps every fact row; ``'inner'`` drops rows with no
    match in any role.
    """
    out = fact
    for fact_col, prefix in roles:
        side = _role(dim, key, prefix, cols)
        out = out.join(side, out[fact_col] == side[f"__{prefix}key"], how).drop(f"__{prefix}key")
    return out


def join_roles_inner(fact: DataFrame, dim: DataFrame, key: str, roles: Sequence[tuple[str, str]], cols: Sequence[str]) -> DataFrame:
    return join_roles(fact, dim, key, roles, cols, "inner")


def join_roles_left(fact: DataFrame, dim: DataFrame, key: str, roles: Sequence[tuple[str, str]], cols: Sequence[str]) -> DataFrame:
    return join_roles(fact, dim, key, roles, cols, "left")


def lookup_with_default(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    label: str,
    out_label: str,
    key_default: Any,
    label_default: Any,
) -> DataFrame:
    """Left join on ``coalesce(key, key_default)``.

    The key column is replaced by its defaulted value, and an unmatched code
    keeps its row with ``label_default`` as its label.
    """
    small = lookup.select(F.col(lookup_key).alias("__lk"), F.col(label).alias("__label"))
    keyed = df.withColumn(key, F.coalesce(F.col(key), F.lit(key_default)))
    joined = keyed.join(small, keyed[key] == small["__lk"], "left")
    return joined.withColumn(out_label, F.coalesce(F.col("__label"), F.lit(label_default))).drop("__lk", "__label")


def anti_join(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no match in ``other``."""
    return df.join(other, key, "left_anti")
