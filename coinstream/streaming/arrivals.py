"""Hourly coin arrivals kept current from beam samples read as a stream.

A coin is a 1 to 0 fall between consecutive clean samples of a boot, so a late sample can
create or cancel a fall next to it. Each micro-batch appends its raw rows to a sample store,
recomputes the falls of only the boots it touched (from all their stored samples, in tick
order) into a per-boot, per-hour table, and re-totals the hours of the machines involved.
Both tables are split into hash buckets of the machine (a bounded number of folders, however
many boots and machines there are), and a batch rewrites only the buckets it touched. Every
step is keyed and idempotent, so replayed batches and restarts give the same tables, and after
the last batch the result equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.functions.timefmt import utc_hour
from coinstream.operators import beams
from coinstream.session import scratch_table
from coinstream.sources.sinks import table_exists
from coinstream.sources.tables import read_table_stream
from coinstream.streaming.runner import run_batches, stream_paths

HOURLY_COLUMNS = ["device_id", "hour", "coins_1", "coins_2", "coins_3", "coins_total", "value"]
# Stored samples are bucketed by boot so a micro-batch reads back only the buckets it touched.
STORE_BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("boot_id"), F.lit(STORE_BUCKETS)).cast("int")


def _device_bucket():
    return F.pmod(F.xxhash64("device_id"), F.lit(STORE_BUCKETS)).cast("int")


def _rewrite(df: DataFrame, path: str) -> None:
    """Replace the device buckets present in ``df``; lineage is cut first because ``df`` reads them."""
    df.checkpoint(eager=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "device_bucket"
    ).parquet(path)


def stream_hourly_coin_arrivals(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    checkpoint, output = stream_paths(spark, "hourly_arrivals", root)
    store, per_boot, result = f"{output}/samples", f"{output}/boot_hours", f"{output}/hourly"
    samples = read_table_stream(spark, root, "beam_samples", max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bucketed = batch.withColumn("bucket", _bucket()).withColumn("batch_id", F.lit(batch_id))
        # Overwriting exactly this batch's partitions makes a replayed batch idempotent.
        bucketed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "batch_id"
        ).parquet(store)
        stored = session.read.parquet(store)
        # Several steps need the batch's boots and their hours: both are worked out once and stored.
        touched = scratch_table(stored.where(F.col("batch_id") == batch_id).select("boot_id", "bucket").distinct())
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        affected = stored.where(F.col("bucket").isin(buckets)).drop("bucket", "batch_id").join(touched.select("boot_id"), "boot_id", "left_semi")
        falls = beams.falls(beams.sample_scan(affected))
        counts = scratch_table(falls.groupBy("boot_id", "device_id", utc_hour(F.col("sample_ts")).alias("hour")).agg(
            *[F.count(F.when(F.col("box") == k, 1)).alias(f"coins_{k}") for k in beams.BOXES]
        ).withColumn("device_bucket", _device_bucket()))
        # Device buckets that touched boots' old or new hours belong to.
        device_buckets = counts.select("device_bucket")
        if table_exists(session, per_boot):
            old_hours = session.read.parquet(per_boot).join(touched.select("boot_id"), "boot_id", "left_semi")
            device_buckets = device_buckets.unionByName(old_hours.select("device_bucket"))
        rewritten = [r["device_bucket"] for r in device_buckets.distinct().collect()]
        # One marker row per rewritten bucket, so a bucket left without hours is still replaced.
        markers = session.createDataFrame([(b,) for b in rewritten], "device_bucket int").select(
            F.lit(None).cast("long").alias("boot_id"),
            F.lit(None).cast("long").alias("device_id"),
            F.lit(None).cast("timestamp").alias("hour"),
            *[F.lit(0).cast("long").alias(f"coins_{k}") for k in beams.BOXES],
            "device_bucket",
        )
        merged = counts.select(*markers.columns).unionByName(markers)
        if table_exists(session, per_boot):
            kept = (
                session.read.parquet(per_boot)
                .where(F.col("device_bucket").isin(rewritten) & F.col("hour").isNotNull())
                .join(touched.select("boot_id"), "boot_id", "left_anti")
            )
            merged = merged.unionByName(kept.select(*merged.columns))
        _rewrite(merged, per_boot)
        hours = session.read.parquet(per_boot).where(F.col("device_bucket").isin(rewritten) & F.col("hour").isNotNull())
        totals = hours.groupBy("device_bucket", "device_id", "hour").agg(
            *[F.sum(f"coins_{k}").alias(f"coins_{k}") for k in beams.BOXES]
        )
        table = totals.select(
            "device_id",
            "hour",
            *[F.col(f"coins_{k}").cast("long").alias(f"coins_{k}") for k in beams.BOXES],
            (F.col("coins_1") + F.col("coins_2") + F.col("coins_3")).cast("long").alias("coins_total"),
            beams.coin_value(F.col("coins_1"), F.col("coins_2"), F.col("coins_3")).cast("long").alias("value"),
            "device_bucket",
        )
        table_markers = markers.select(
            "device_id", "hour", *[f"coins_{k}" for k in beams.BOXES],
            F.lit(0).cast("long").alias("coins_total"), F.lit(0).cast("long").alias("value"), "device_bucket",
        )
        _rewrite(table.unionByName(table_markers), result)

    run_batches(samples, update, checkpoint, "stream_hourly_coin_arrivals")
    if not table_exists(spark, result):
        return spark.createDataFrame([], "device_id bigint, hour timestamp, coins_1 bigint, coins_2 bigint, coins_3 bigint, coins_total bigint, value bigint")
    return spark.read.parquet(result).where(F.col("hour").isNotNull()).select(*HOURLY_COLUMNS)
