"""Typed casts for the trip feeds.

Raw identifiers arrive as text, sometimes written with a trailing ``.0``
(``'2.0'``).  The strict rule accepts any whole number, with or without that
suffix, and fails the job on anything else; the lenient rule, used by the
cloud-warehouse flavour of green staging, turns anything that is not a plain
integer literal into NULL.  Money and distance become ``decimal(18,3)`` so
that sums are exact; Spark's double-to-decimal cast rounds half away from
zero on the shortest decimal form of the double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.schemas import MONEY

_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def whole_number_int(col: Column, target: T.DataType = T.IntegerType()) -> Column:
    """Text of a whole number (``'2'``, ``' 2 '``, ``'2.0'``) to an integer type.

    Plain integer literals take the fast ``try_cast`` path; only the rest are
    matched against the whole-number pattern.  Any other text raises, failing
    the job, like a strict database cast.
    """
    text = F.trim(col)
    direct = text.try_cast(target)
    return (
        F.when(col.isNull(), F.lit(None).cast(target))
        .when(direct.isNotNull(), direct)
        .when(text.rlike(_WHOLE_NUMBER), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).cast(target))
        .otherwise(F.raise_error(F.concat(F.lit("not a whole number: '"), col, F.lit("'"))))
        .cast(target)
    )


def strict_cast(col: Column, target: T.DataType, source: T.DataType) -> Column:
    """Cast that fails the job on input the target type cannot hold.

    Integers from text follow :func:`whole_number_int`; integers from
    fractional numbers round half away from zero first (``1.7`` gives 2).
    Everything else is Spark's ANSI cast.
    """
    if isinstance(target, _INTEGRAL):
        if isinstance(source, T.StringType):
            return whole_number_int(col, target)
        if isinstance(source, _FRACTIONAL):
            return F.round(col, 0).cast(target)
    if source == target:
        return col
    return col.cast(target)


def safe_cast(col: Column, target: T.DataType, source: T.DataType, lenient: bool) -> Column:
    """Lenient casts give NULL for input that is not a literal of the target
    type (``'2.0'`` is not an integer literal); otherwise this is
    :func:`strict_cast`."""
    if not lenient:
        return strict_cast(col, target, source)
    if source == target:
        return col
    return col.try_cast(target)


def to_money(col: Column, source: T.DataType) -> Column:
    """Dollars or miles as ``decimal(18,3)``, rounding half away from zero."""
    return strict_cast(col, MONEY, source)


def whole_number_or_null(col: Column, target: T.DataType = T.IntegerType()) -> Column:
    """Like :func:`whole_number_int`, but text that is not a whole number gives NULL.

    Used where a value only serves to match a key, so an unreadable value
    simply finds no match.
    """
    text = F.trim(col)
    direct = text.try_cast(target)
    return F.when(direct.isNotNull(), direct).when(
        text.rlike(_WHOLE_NUMBER), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast(target)
    ).cast(target)
