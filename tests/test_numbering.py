"""Row numbers must not depend on how many partitions the rows fill."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from coinstream.operators.scan import number_rows


def test_numbers_equal_row_number_over_many_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(300_000).select((F.pow(F.rand(3), 4) * 9).cast("int").alias("k"), F.xxhash64("id").alias("o"), "id")
        rows = rows.repartition(12)
        got = number_rows(rows, ["k"], ["o"], "n")
        assert got.select(F.spark_partition_id()).distinct().count() > 1
        expected = F.row_number().over(Window.partitionBy("k").orderBy("o"))
        assert got.withColumn("e", expected).where("n != e").count() == 0
        assert got.count() == 300_000
    finally:
        spark.conf.set(setting, before)
