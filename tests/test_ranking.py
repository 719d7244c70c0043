"""Distributed ranks equal those of a plain window, also with columns outside the order."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.operators.ranking import rank_within_groups


def test_ranks_with_an_extra_column(spark):
    rows = spark.range(60_000).select("id", (F.col("id") % 3 * F.col("id") % 2).alias("g"), F.xxhash64("id").alias("v"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    got = rank_within_groups(rows, "g", [F.col("v"), F.col("id")], "rank", num_partitions=7)
    want = F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))
    assert got.withColumn("want", want).where("rank != want").count() == 0
    assert got.count() == 60_000
