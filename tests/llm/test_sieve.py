"""Bitmaps that keep rows without a partner out of a join."""

from pyspark.sql import functions as F

from tripworks.llm.sieve import Sieve


def test_ids_that_differ_in_high_bits_only_are_told_apart(spark):
    ids = spark.range(4000).select(F.shiftleft("id", 33).alias("id"))  # as numbered by Spark, one row in each partition
    some = ids.where(F.col("id") < F.lit(100 << 33))
    passed = ids.where(Sieve(some).column("id"))
    assert some.join(passed, "id").count() == 100
    assert passed.count() < 400


def test_large_ids_beside_null_pass(spark):
    ids = [(2**60 + i,) for i in range(50)]
    rows = spark.createDataFrame([*ids, (None,)], "id long").coalesce(1)
    assert rows.where(Sieve(spark.createDataFrame(ids, "id long")).column("id")).count() == 50
