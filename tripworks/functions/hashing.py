"""Text forms and hashes of trip rows.

Two keys are hashed:

- the warehouse ``trip_id`` (:func:`surrogate_key`): values joined by ``-``,
  with NULL written as a fixed placeholder;
- the monthly loader's row fingerprint (:func:`row_fingerprint`): values
  concatenated with no separator and NULL written as ``''``.

Both hash text, so the text form of each type is fixed here: timestamps as
``YYYY-MM-DD HH:MM:SS`` with six fractional digits only when fractional, and
doubles in their shortest exact decimal form without exponent or trailing
zeros (``7``, ``52.5``, ``-0``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for NULL inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def timestamp_text(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` only when the time is fractional."""
    text = col.cast(T.StringType())
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def _strip_fraction_zeros(text: Column) -> Column:
    # '12.50' -> '12.5', '7.0' -> '7', '100' stays '100'
    return F.when(text.contains("."), F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))).otherwise(text)


def double_text(col: Column) -> Column:
    """Shortest exact decimal text of a double, without exponent or trailing zeros.

    Spark prints doubles as Java does (``7.0``, ``1.23456785E7``, ``5.0E-4``);
    the exponent form is expanded here with string functions so the whole
    expression stays inside generated code.
    """
    text = col.cast(T.StringType())
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, parts, 1)
    digits = F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3))
    exp = F.regexp_extract(text, parts, 4).cast(T.IntegerType())
    n_digits = F.length(digits)
    int_len = exp + 1
    big = F.when(
        n_digits <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), F.greatest(int_len - n_digits, F.lit(0)))),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, n_digits))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, _strip_fraction_zeros(F.when(exp >= 0, big).otherwise(small)))
    plain = _strip_fraction_zeros(text)
    return F.when(col.isNull(), F.lit(None).cast(T.StringType())).when(
        text.contains("E"), expanded
    ).otherwise(plain)


def as_text(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value for hashing, by its Spark type."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(col.cast(T.DoubleType()))
    return col.cast(T.StringType())


def _typed(df: DataFrame, cols: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [as_text(F.col(c), types[c]) for c in cols]


def surrogate_key(df: DataFrame, cols: list[str]) -> Column:
    """MD5 hex of the values' text joined by ``-``, NULL written as a placeholder."""
    return F.md5(F.concat_ws("-", *[F.coalesce(t, F.lit(SURROGATE_NULL)) for t in _typed(df, cols)]))


def row_fingerprint(df: DataFrame, cols: list[str], separator: str = "") -> Column:
    """MD5 hex of the values' text concatenated with ``separator``, NULL as ``''``.

    With the default empty separator, rows that differ only in how adjacent
    values split (locations 1, 23 versus 12, 3) share a fingerprint; pass a
    separator to tell them apart.
    """
    return F.md5(F.concat_ws(separator, *[F.coalesce(t, F.lit("")) for t in _typed(df, cols)]))
