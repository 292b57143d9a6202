"""Defaults and code-to-label maps."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the trip feeds and the companies behind them.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def fill_default(col: Column, value: Any) -> Column:
    """Replace NULL with ``value``."""
    return F.coalesce(col, F.lit(value))


def map_codes(col: Column, mapping: Mapping[Any, Any]) -> Column:
    """A ``CASE`` over the mapping with no ``ELSE``: unknown codes give NULL."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == F.lit(code), F.lit(label)) if expr is None else expr.when(col == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None)


def vendor_name(col: Column) -> Column:
    return map_codes(col, VENDOR_NAMES)
