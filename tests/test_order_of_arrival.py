"""Stream results don't depend on how events arrive; numbering doesn't depend on partitions."""

import decimal
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from larder.operators.numbering import ordinal, running_sum
from larder.sources.tables import load


@pytest.mark.parametrize("partitions", ["4", "40"])
def test_numbers_of_a_table_too_large_to_sample_whole(spark, partitions, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(400_000).select(
            F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("key"),
            F.xxhash64("id").alias("place"), (F.col("id") % 7).alias("amount"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
        window = Window.partitionBy("key").orderBy("place")
        exact = rows.select("place", F.row_number().over(window).alias("n"), F.sum("amount").over(window).alias("total"))
        numbered = ordinal(rows, ["key"], ["place"], "n2").join(exact, "place")
        assert numbered.where("n = n2 AND more IS NOT NULL").count() == 400_000
        summed = running_sum(rows, ["key"], ["place"], "amount", "total2").join(exact, "place")
        assert summed.where("total = total2 AND more IS NOT NULL").count() == 400_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
