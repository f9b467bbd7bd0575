"""Fleet monitoring: how much each machine logged, counted and reported, per day.

A machine that keeps sampling but stops pushing snapshots, or pushes without counting coins,
shows up here first. Every figure is a per-(device, day) aggregation that Spark combines
map-side, and the three sources are joined on that small key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.functions.timefmt import utc_date
from coinstream.operators.beams import BOXES
from coinstream.plans import firmware
from coinstream.sources.snapshot_export import unique_pushes
from coinstream.sources.tables import read_table

ACTIVITY_COLUMNS = ["samples", "coins", "snapshots", "dispatches", "pushes"]


def activity_table(scan: DataFrame, events: DataFrame, pushes: DataFrame) -> DataFrame:
    """Per device and UTC day: clean samples, coins, replayed snapshots and dispatches, pushes received.

    ``scan`` is the beam sample scan (clean samples with previous levels), ``events`` the
    trigger firings of the firmware replay and ``pushes`` the raw push export. Days count by
    the sample time for samples, coins and firings, and by the receipt time for pushes.
    """
    falls = [F.when((F.col(f"prev_{k}") == 1) & (F.col(f"ir_{k}") == 0), 1).otherwise(0) for k in BOXES]
    sampled = scan.groupBy("device_id", utc_date(F.col("sample_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(falls[0] + falls[1] + falls[2]).alias("coins"),
    )
    fired = events.groupBy("device_id", utc_date(F.col("sample_ts")).alias("day")).agg(
        F.count(F.when(F.col("kind") == "snapshot", 1)).alias("snapshots"),
        F.count(F.when(F.col("kind") == "dispatch", 1)).alias("dispatches"),
    )
    pushed = unique_pushes(pushes).groupBy("device_id", utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("pushes")
    )
    joined = sampled.join(fired, ["device_id", "day"], "full").join(pushed, ["device_id", "day"], "full")
    return joined.select(
        "device_id",
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ACTIVITY_COLUMNS],
    )


def device_activity(spark: SparkSession, root: str) -> DataFrame:
    """Samples, coins, snapshots, dispatches and pushes per machine and UTC day."""
    return activity_table(
        firmware.scan(spark, root), firmware.firings(spark, root), read_table(spark, root, "snapshot_pushes")
    )
