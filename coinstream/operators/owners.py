"""Which machine a boot belongs to when its log rows disagree.

A boot runs on one machine, but a log can carry a few rows of a boot under another device_id
(a mislabelled copy). Per-boot reports name the machine that logged most of the boot's rows;
ties go to the smallest device_id. Both steps are aggregations, so Spark combines them
map-side: each task sends one partial row per (boot, device) before the shuffle, however many
rows a hot boot holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def boot_owner(rows: DataFrame, key: str = "boot_id", weight: Column | None = None) -> DataFrame:
    """One row per ``key``: the device_id holding most of its rows (smallest id on ties).

    ``weight`` is the number of log rows that each row stands for, by default one.
    """
    per_device = rows.groupBy(key, "device_id").agg(F.sum(F.lit(1) if weight is None else weight).alias("_rows"))
    owner = per_device.groupBy(key).agg(
        F.max_by("device_id", F.struct(F.col("_rows"), -F.col("device_id"))).alias("device_id")
    )
    return owner


def with_owner(per_key: DataFrame, rows: DataFrame, key: str = "boot_id", weight: Column | None = None) -> DataFrame:
    """``per_key`` (one row per key, without device_id) with the owning device of each key."""
    return per_key.join(boot_owner(rows, key, weight), key, "left")
