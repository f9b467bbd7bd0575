"""Infrared beam samples: clean samples, level transitions (coins) and running coin counts.

Each box has a beam that reads 1 when clear and 0 when blocked; a 1 to 0 fall is one coin.
Counts restart at every boot, so every scan here is keyed by boot_id and ordered by tick.

Scale: a single boot may hold a large share of all samples, so the scan is split into
segments of ``SEGMENT_TICKS`` consecutive ticks. Samples are shuffled once, on
(boot_id, segment); de-duplication, the in-segment lag and running sums all reuse that
partitioning. Each segment's first and last levels and its internal fall counts form a small
summary table; a window over that table carries levels and counts across segment borders, and
the carry is joined back on (boot_id, segment).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinstream.operators.cleaning import FACE_VALUES
from coinstream.session import scratch_table

BOXES = (1, 2, 3)
SEGMENT_TICKS = 1 << 16
LEVELS = [f"ir_{k}" for k in BOXES]
# Which of the rows of one tick is its clean sample: the first in this order.
PREFERENCE = ["received_at", *LEVELS, "device_id", "sample_ts", "send_ok", "link_up"]


def tick_segment(tick: Column) -> Column:
    return F.floor(tick / F.lit(SEGMENT_TICKS)).cast("long")


def _dedupe_agg(staged: DataFrame, group: list[str]) -> DataFrame:
    chosen = F.min_by(F.struct("device_id", "sample_ts", *LEVELS, "send_ok", "link_up"), F.struct(*PREFERENCE))
    picked = staged.groupBy(*group).agg(chosen.alias("s"))
    return picked.select(
        F.col("s.device_id").alias("device_id"),
        *group,
        F.col("s.sample_ts").alias("sample_ts"),
        *[F.col(f"s.{c}").alias(c) for c in LEVELS],
        F.coalesce(F.col("s.send_ok"), F.lit(True)).alias("send_ok"),
        F.coalesce(F.col("s.link_up"), F.lit(True)).alias("link_up"),
    )


def read_samples(raw: DataFrame) -> DataFrame:
    """One clean sample per (boot_id, tick): rows with a null level dropped, repeats counted once.

    Among differing rows of a tick the earliest received wins, then the smallest levels (then,
    for full determinism, the smallest device, sample time and flags); unknown send and link
    flags default to true.
    """
    complete = raw.where(F.col("ir_1").isNotNull() & F.col("ir_2").isNotNull() & F.col("ir_3").isNotNull())
    clean = _dedupe_agg(complete, ["boot_id", "tick"])
    return clean.select("device_id", "boot_id", "tick", "sample_ts", *LEVELS, "send_ok", "link_up")


def _segment_order() -> WindowSpec:
    return Window.partitionBy("boot_id", "_segment").orderBy("tick")


def _segment_scan(raw: DataFrame, start: DataFrame | None) -> DataFrame:
    """Clean samples with their segment, the previous levels in it (_lp_1..3) and their falls (_fall_1..3).

    Samples are sorted once, in the order in which the first row of a tick is the one to keep; all
    windows over a segment reuse that order.
    """
    complete = raw.where(F.col("ir_1").isNotNull() & F.col("ir_2").isNotNull() & F.col("ir_3").isNotNull())
    if start is not None:
        # A start row enters as the boot's first sample (no sample time), seeding the levels.
        seeds = start.select(
            "device_id",
            "boot_id",
            "tick",
            F.lit(None).cast("timestamp").alias("sample_ts"),
            F.lit(None).cast("timestamp").alias("received_at"),
            *LEVELS,
            F.lit(True).alias("send_ok"),
            F.lit(True).alias("link_up"),
        )
        complete = complete.select(*seeds.columns).unionByName(seeds)
    staged = complete.withColumn("_segment", tick_segment(F.col("tick"))).repartition("boot_id", "_segment")
    copies = Window.partitionBy("boot_id", "_segment", "tick").orderBy(*PREFERENCE)
    clean = staged.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").select(
        "device_id", "boot_id", "_segment", "tick", "sample_ts", *LEVELS,
        *[F.coalesce(flag, F.lit(True)).alias(flag) for flag in ("send_ok", "link_up")],
    )
    return clean.select("*", *[F.lag(f"ir_{k}").over(_segment_order()).alias(f"_lp_{k}") for k in BOXES]).select(
        "*",
        *[F.when((F.col(f"_lp_{k}") == 1) & (F.col(f"ir_{k}") == 0), 1).otherwise(0).alias(f"_fall_{k}") for k in BOXES],
    )


def _with_running_falls(segments: DataFrame) -> DataFrame:
    running = _segment_order().rowsBetween(Window.unboundedPreceding, 0)
    return segments.select("*", *[F.sum(f"_fall_{k}").over(running).alias(f"_lf_{k}") for k in BOXES])


def sample_scan(raw: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Clean samples with the previous levels and running fall counts of their boot.

    Columns: device_id, boot_id, tick, sample_ts, ir_1..3, send_ok, link_up, prev_1..3 (the
    boot's previous clean levels, null on its first sample), count_1..3, count_total and
    _segment.

    ``start`` resumes boots from a known point: one row per boot with boot_id, device_id, tick,
    the clean levels ir_1..3 at that tick and the counts count_1..3 after it. ``raw`` then holds
    only that boot's samples after the tick; its first sample compares with the start levels
    and its counts continue from the start counts.
    """
    segments = _segment_scan(raw, start)
    return _carry_across(_with_running_falls(segments), segments, start)


def thin_out(scan: DataFrame, flag: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The samples of a scan that ``flag`` marks in a boolean column _wanted, with the ends of all segments.

    The column samples counts the samples that a row stands for: itself and those left out since the
    row before it, which all came from the same device.
    """
    order = _segment_order()
    other = lambda neighbour: F.coalesce(neighbour != F.col("device_id"), F.lit(True))  # also at a segment's ends
    numbered = scan.select(
        "*", F.row_number().over(order).alias("_number"),
        (other(F.lag("device_id").over(order)) | other(F.lead("device_id").over(order))).alias("_end"),
    )
    return flag(numbered).where(F.col("_wanted") | F.col("_end")).withColumn(
        "samples", (F.col("_number") - F.coalesce(F.lag("_number").over(order), F.lit(0))).cast("long")
    ).drop("_number", "_end")


def selected_scan(raw: DataFrame, flag: Callable[[DataFrame], DataFrame], start: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`sample_scan` that ``flag`` marks, with every coin and the ends of all segments.

    Jobs that look at few of the samples use it: samples are shuffled and sorted once, and only
    the selected rows are stored and read again. ``flag`` gets the clean samples with their levels,
    flags, _segment and the levels before them in it as prev_1..3 (null at a segment's start) and
    returns them with a boolean column _wanted. The column samples is that of :func:`thin_out`.
    """
    segments = _with_running_falls(_segment_scan(raw, start)).select("*", *[F.col(f"_lp_{k}").alias(f"prev_{k}") for k in BOXES])
    coin = (F.col("_fall_1") + F.col("_fall_2") + F.col("_fall_3")) > 0
    chosen = thin_out(segments, lambda scan: flag(scan).withColumn("_wanted", F.col("_wanted") | coin))
    stored = scratch_table(chosen.drop("_wanted", *[f"prev_{k}" for k in BOXES]))
    return _carry_across(stored, stored, start, "samples")


def _carry_across(local: DataFrame, segments: DataFrame, start: DataFrame | None, *more: str) -> DataFrame:
    """Carry levels and counts across segment borders, from each segment's ends and falls in ``segments``."""
    summary = segments.groupBy("boot_id", "_segment").agg(
        *[F.min_by(f"ir_{k}", "tick").alias(f"_first_{k}") for k in BOXES],
        *[F.max_by(f"ir_{k}", "tick").alias(f"_last_{k}") for k in BOXES],
        *[F.sum(f"_fall_{k}").alias(f"_int_{k}") for k in BOXES],
    )
    by_seg = Window.partitionBy("boot_id").orderBy("_segment")
    entering = summary.select(
        "boot_id",
        "_segment",
        *[F.lag(f"_last_{k}").over(by_seg).alias(f"_in_{k}") for k in BOXES],
        *[F.col(f"_first_{k}") for k in BOXES],
        *[F.col(f"_int_{k}") for k in BOXES],
    ).select(
        "boot_id",
        "_segment",
        *[F.col(f"_in_{k}") for k in BOXES],
        *[
            F.when((F.col(f"_in_{k}") == 1) & (F.col(f"_first_{k}") == 0), 1).otherwise(0).alias(f"_ff_{k}")
            for k in BOXES
        ],
        *[F.col(f"_int_{k}") for k in BOXES],
    )
    before = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    carry = entering.select(
        "boot_id",
        "_segment",
        *[F.col(f"_in_{k}") for k in BOXES],
        *[F.col(f"_ff_{k}") for k in BOXES],
        *[
            F.coalesce(F.sum(F.col(f"_int_{k}") + F.col(f"_ff_{k}")).over(before), F.lit(0)).alias(f"_cb_{k}")
            for k in BOXES
        ],
    )
    joined = local.join(carry, ["boot_id", "_segment"], "left")
    counts = [
        (F.col(f"_cb_{k}") + F.col(f"_ff_{k}") + F.col(f"_lf_{k}")).cast("long").alias(f"count_{k}") for k in BOXES
    ]
    out = joined.select(
        "device_id",
        "boot_id",
        "tick",
        "sample_ts",
        *LEVELS,
        "send_ok",
        "link_up",
        *[F.coalesce(F.col(f"_lp_{k}"), F.col(f"_in_{k}")).alias(f"prev_{k}") for k in BOXES],
        *counts,
        "_segment",
        *more,
    )
    if start is not None:
        offsets = start.select("boot_id", *[F.col(f"count_{k}").alias(f"_off_{k}") for k in BOXES])
        resumed = out.where(F.col("sample_ts").isNotNull()).join(offsets, "boot_id", "left")
        out = resumed.select(
            *[
                (F.col(c) + F.coalesce(F.col(f"_off_{c[-1]}"), F.lit(0))).alias(c)
                if c in ("count_1", "count_2", "count_3")
                else F.col(c)
                for c in out.columns
            ]
        )
    return out.withColumn("count_total", F.col("count_1") + F.col("count_2") + F.col("count_3"))


def detect_edges(scan: DataFrame) -> DataFrame:
    """One row per level transition: 'fall' for 1 to 0 (a coin), 'rise' for 0 to 1."""
    per_box = scan.select(
        "device_id",
        "boot_id",
        "tick",
        "sample_ts",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("box"),
                        F.when((F.col(f"prev_{k}") == 1) & (F.col(f"ir_{k}") == 0), F.lit("fall"))
                        .when((F.col(f"prev_{k}") == 0) & (F.col(f"ir_{k}") == 1), F.lit("rise"))
                        .alias("direction"),
                    )
                    for k in BOXES
                ]
            )
        ).alias("e"),
    )
    return per_box.where(F.col("e.direction").isNotNull()).select(
        "device_id", "boot_id", "tick", F.col("e.box").alias("box"), F.col("e.direction").alias("direction"), "sample_ts"
    )


def falls(scan: DataFrame) -> DataFrame:
    """Only the coin transitions (1 to 0), one row per box and tick."""
    return detect_edges(scan).where(F.col("direction") == "fall")


def running_counts(scan: DataFrame) -> DataFrame:
    """Cumulative coin counts per box and overall at every clean sample of a boot."""
    return scan.select("device_id", "boot_id", "tick", "count_1", "count_2", "count_3", "count_total")


def coin_value(c1: Column, c2: Column, c3: Column) -> Column:
    return c1 * F.lit(FACE_VALUES[1]) + c2 * F.lit(FACE_VALUES[2]) + c3 * F.lit(FACE_VALUES[3])


def arrivals_by_hour(fall_rows: DataFrame, hour: Column) -> DataFrame:
    """Coins per box, in total and their money value per device and hour bucket."""
    agg = fall_rows.groupBy("device_id", hour.alias("hour")).agg(
        *[F.count(F.when(F.col("box") == k, 1)).alias(f"coins_{k}") for k in BOXES]
    )
    return agg.select(
        "device_id",
        "hour",
        *[f"coins_{k}" for k in BOXES],
        (F.col("coins_1") + F.col("coins_2") + F.col("coins_3")).alias("coins_total"),
        coin_value(F.col("coins_1"), F.col("coins_2"), F.col("coins_3")).cast("long").alias("value"),
    )


def stamp_ticks(samples: DataFrame, boots: DataFrame) -> DataFrame:
    """Device-clock time of each sample: boot time plus one second per ten ticks, counting tick 0."""
    joined = samples.join(boots.select("boot_id", "boot_ts"), "boot_id", "left")
    seconds = (F.floor(F.col("tick") / F.lit(10)) + F.lit(1)).cast("long")
    device_ts = F.timestamp_add("SECOND", seconds, F.col("boot_ts"))
    return joined.select("device_id", "boot_id", "tick", device_ts.alias("device_ts"))
