"""Column expressions used across the models.  All are JVM-side built-ins."""

from tripworks.functions.casts import safe_cast, strict_cast, to_money, whole_number_int
from tripworks.functions.codes import fill_default, map_codes, vendor_name
from tripworks.functions.hashing import double_text, row_fingerprint, surrogate_key, timestamp_text
from tripworks.functions.timefns import day_of, duration_minutes, month_start, round_to

__all__ = [
    "day_of", "double_text", "duration_minutes", "fill_default", "map_codes", "month_start",
    "round_to", "row_fingerprint", "safe_cast", "strict_cast", "surrogate_key", "timestamp_text",
    "to_money", "vendor_name", "whole_number_int",
]
