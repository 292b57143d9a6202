"""Rows with frequent and rare keys are looked up alike."""

from tripworks.llm.skew import having


def test_rows_of_frequent_and_rare_keys(spark):
    spark.range(30_000).selectExpr("id as place", "if(id < 29000, 0, id) as key", "'x' as word").createOrReplaceTempView("placed")
    rows = spark.table("placed").union(spark.createDataFrame([(-1, None, "x")], "place long, key long, word string"))
    counts = rows.where("key % 2 = 0").groupBy("word", "key").count().withColumnRenamed("count", "n")
    found = having(rows, counts, "word", "key")
    assert found.columns == rows.columns
    assert sorted(x.place for x in found.collect()) == [*range(29_000), *range(29_000, 30_000, 2)]
