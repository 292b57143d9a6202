"""A bitmap of bounded size that keeps rows without a partner out of a join's shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm.storage import on_release
from tripworks.llm.words import mix

MAX_BITS = 1 << 27  # 16 MB, at any size of the input
BITS_A_KEY = 32
_BITS_A_ROW = 32_768  # of Spark's bitmap functions


def _place(values: np.ndarray, bits: int) -> np.ndarray:
    """Each key's bit.  Ids may differ in their high bits only, as those that Spark numbers rows with do, so all bits count."""
    return (mix(values.astype(np.int64).view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64)


class Sieve:
    """Which keys may be in a set: every key that is passes, and few of those that aren't.

    The join that follows decides.  A set too large for the largest bitmap lets
    more rows through to it, and loses none.
    """

    def __init__(self, keys: DataFrame):
        """``keys`` has one column of whole numbers, none of them null; a stored table is best, as it is read twice."""
        wanted = max(BITS_A_KEY * keys.count(), _BITS_A_ROW)
        self.bits = min(1 << (wanted - 1).bit_length(), MAX_BITS)
        bits = self.bits
        at = F.pandas_udf(lambda values: pd.Series(_place(values.to_numpy(), bits) + 1), "long")(F.col(keys.columns[0]))
        rows = (keys.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("row"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).toArrow())
        bitmap = np.zeros((self.bits // _BITS_A_ROW, _BITS_A_ROW // 8), np.uint8)
        for row, bits in zip(rows["row"].to_pylist(), rows["bits"].to_pylist(), strict=True):
            bitmap[row - 1] = np.frombuffer(bits, np.uint8)
        self.bitmap = keys.sparkSession.sparkContext.broadcast(bitmap.ravel())
        on_release(self.bitmap.destroy)

    def passes(self, values: np.ndarray) -> np.ndarray:
        """For use within tasks: whether each key may be in the set."""
        at = _place(values, self.bits)
        return (self.bitmap.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def column(self, key: str) -> Column:
        """A filter on column ``key``; null never passes."""
        def passes(values: pd.Series) -> pd.Series:
            return pd.Series(self.passes(values.to_numpy()))

        return F.pandas_udf(passes, "boolean")(F.coalesce(F.col(key), F.lit(0))) & F.col(key).isNotNull()
