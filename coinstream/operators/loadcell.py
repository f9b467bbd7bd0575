"""Load-cell samples under box 1: signed readings, tare, calibrated grams and the held weight.

Per boot the firmware discards sample 0, seeds a low-pass filter with samples 1 to 3, takes
the tare (zero offset) from samples 4 to 23, then reads blocks of three samples from sample 24
on; block b is read on beam tick 20·b.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstream.functions.numeric import sign_extend_24
from coinstream.functions.text import round_to_hundredths
from coinstream.operators.owners import with_owner
from coinstream.operators.repair import history_segment
from coinstream.operators.scan import Running, segmented_running

SEED_SAMPLES = (1, 3)
TARE_SAMPLES = (4, 23)
FIRST_BLOCK_SAMPLE = 24
BLOCK_SIZE = 3
TICKS_PER_BLOCK = 20
SCALE_UNITS_PER_GRAM = 992.0
LOWPASS_ALPHA = 0.1
SEGMENT_TICKS = 1 << 16
FILTER_SEGMENT = 1024


def signed_samples(raw: DataFrame) -> DataFrame:
    """One row per (boot_id, sample_no) with its signed value, or null when the sample failed.

    Repeated identical words count once; disagreeing words, or a null word, make the sample
    failed. device_id is the boot's owner (see :mod:`coinstream.operators.owners`).
    """
    grouped = raw.groupBy("boot_id", "sample_no").agg(
        F.min("word").alias("_lo"),
        F.max("word").alias("_hi"),
        F.count(F.when(F.col("word").isNull(), 1)).alias("_nulls"),
    )
    ok = (F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))
    return with_owner(grouped, raw).select(
        "device_id",
        "boot_id",
        "sample_no",
        F.when(ok, sign_extend_24(F.col("_lo"))).cast("long").alias("value"),
    )


def block_average(signed: DataFrame) -> DataFrame:
    """Mean of each full block of three samples after start-up; null unless all three are good."""
    blocks = signed.where(F.col("sample_no") >= FIRST_BLOCK_SAMPLE).withColumn(
        "block", F.floor((F.col("sample_no") - F.lit(FIRST_BLOCK_SAMPLE)) / F.lit(BLOCK_SIZE)).cast("long")
    )
    agg = blocks.groupBy("boot_id", "block").agg(
        F.min("device_id").alias("device_id"),
        F.count("value").cast("int").alias("n"),
        F.avg("value").alias("_mean"),
    )
    return agg.select(
        "device_id", "boot_id", "block", "n", F.when(F.col("n") == BLOCK_SIZE, F.col("_mean")).alias("mean")
    )


def tare_offset(signed: DataFrame) -> DataFrame:
    """Each boot's zero offset: the mean of its good samples 4 to 23 (null when there are none)."""
    lo, hi = TARE_SAMPLES
    tare = F.col("sample_no").between(lo, hi)
    agg = signed.groupBy("boot_id").agg(
        F.min("device_id").alias("device_id"),
        F.count(F.when(tare, F.col("value"))).cast("int").alias("n"),
        F.avg(F.when(tare, F.col("value"))).alias("offset"),
    )
    return agg.select("device_id", "boot_id", "n", "offset")


def calibrate_weight(blocks: DataFrame, tares: DataFrame, scale: float = SCALE_UNITS_PER_GRAM) -> DataFrame:
    """Grams per block: (mean − offset) / scale, or 0.0 when the block or the tare failed."""
    joined = blocks.join(tares.select("boot_id", "offset"), "boot_id", "left")
    grams = F.coalesce((F.col("mean") - F.col("offset")) / F.lit(scale), F.lit(0.0))
    return joined.select(
        "device_id",
        "boot_id",
        "block",
        (F.col("block") * F.lit(TICKS_PER_BLOCK)).cast("long").alias("tick"),
        grams.alias("grams"),
    )


def round_weights(weights: DataFrame) -> DataFrame:
    """Grams rounded to hundredths as written into snapshots."""
    return weights.select("device_id", "boot_id", "block", round_to_hundredths(F.col("grams")).alias("weight"))


def hold_weight(ticks: DataFrame, weights: DataFrame) -> DataFrame:
    """The weight in force at each tick: the latest block read at or before it, else 0.0.

    An as-of join done as a union and a segmented last-value scan per boot: reads sort before
    samples on the same tick, so a read counts from its own tick on.
    """
    reads = weights.select(
        "boot_id", "tick", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("device_id"), F.col("grams")
    )
    wanted = ticks.select("boot_id", "tick", F.lit(1).alias("_kind"), "device_id", F.lit(None).cast("double").alias("grams"))
    both = reads.unionByName(wanted)
    scanned = segmented_running(
        both,
        ["boot_id"],
        F.floor(F.col("tick") / F.lit(SEGMENT_TICKS)).cast("long"),
        ["tick", "_kind"],
        [Running("_held", "grams", "last")],
    )
    return scanned.where(F.col("_kind") == 1).select(
        "device_id", "boot_id", "tick", F.coalesce(F.col("_held"), F.lit(0.0)).alias("weight_1")
    )


def lowpass(signed: DataFrame, alpha: float = LOWPASS_ALPHA, segment: int = FILTER_SEGMENT) -> DataFrame:
    """First-order low-pass filter y += alpha·(x − y) over each boot's good samples from 24 on.

    The seed is the mean of the boot's good samples 1 to 3, or the first filtered sample itself. The
    filter is linear: n samples after a value y it holds (1 − alpha)ⁿ·y plus what it makes of those
    samples from zero. So boots are cut into segments that are filtered from zero in parallel, and the
    value that enters each segment is added, faded, to its rows. That value comes from the segments
    before it, as far back as they still count in a double.
    """
    if not 0 < alpha <= 0.4 or not 0 < segment <= FILTER_SEGMENT:
        raise ValueError(f"alpha must be above 0 and at most 0.4, segment from 1 to {FILTER_SEGMENT}")
    number, fade = F.col("sample_no"), F.lit(1 - alpha)
    reach = math.ceil(-45 / math.log(1 - alpha))
    good = signed.where(F.col("value").isNotNull())
    seed = F.coalesce(
        F.avg(F.when(number.between(*SEED_SAMPLES), F.col("value"))),
        F.min_by("value", F.when(number >= FIRST_BLOCK_SAMPLE, number)),
    )
    seeds = good.groupBy("boot_id").agg(F.lit(-1).cast("long").alias("_segment"), F.lit(0).alias("_n"), seed.alias("_own"))

    rows = good.where(number >= FIRST_BLOCK_SAMPLE).withColumn(
        "_segment", F.floor((number - FIRST_BLOCK_SAMPLE) / segment).cast("long")
    )
    inside = Window.partitionBy("boot_id", "_segment").orderBy("sample_no")
    weighted = F.col("value") * alpha * F.pow(fade, -F.col("_n"))
    own = F.sum(weighted).over(inside.rowsBetween(Window.unboundedPreceding, 0)) * F.pow(fade, F.col("_n"))
    local = rows.repartition("boot_id", "_segment").withColumn("_n", F.row_number().over(inside)).withColumn("_own", own)

    ends = local.groupBy("boot_id", "_segment").agg(F.max("_n").alias("_n"), F.max_by("_own", "_n").alias("_own"))
    boots = Window.partitionBy("boot_id")
    counted = seeds.unionByName(ends).withColumn("_through", F.sum("_n").over(boots.orderBy("_segment")))
    before = F.collect_list(F.struct("_n", "_own")).over(boots.orderBy("_through").rangeBetween(-(segment + reach), -1))
    entering = F.aggregate(before, F.lit(0.0), lambda y, s: y * F.pow(fade, s["_n"]) + s["_own"])
    carried = counted.select("boot_id", "_segment", entering.alias("_entering"))
    return local.join(carried, ["boot_id", "_segment"]).select(
        "device_id", "boot_id", "sample_no", (F.col("_own") + F.col("_entering") * F.pow(fade, F.col("_n"))).alias("filtered")
    )


COIN_GRAMS = 5.1


def weight_consistency(snapshots: DataFrame, coin_grams: float = COIN_GRAMS) -> DataFrame:
    """Compare the grams that each snapshot adds to box 1 with the coins it adds.

    An error of over half a coin is a 'mismatch'. The smaller ones add up to the drift, from the
    machine's first snapshot or last restart on; more than one coin of it is flagged as 'drift'.
    """
    order = ["ts", "seq"]
    rows = snapshots.select("device_id", "ts", "seq", F.struct("count_1", "weight_1").alias("now"))
    paired = segmented_running(rows, ["device_id"], history_segment(), order, [Running("before", "now", "last", inclusive=False)])
    changes = paired.select(
        "device_id", "ts", "seq",
        (F.col("now.count_1").cast("decimal(19,0)") - F.col("before.count_1").cast("decimal(19,0)")).alias("coins"),
        F.round(F.col("now.weight_1") - F.col("before.weight_1"), 3).alias("grams"))
    error = F.round(F.col("grams") - coin_grams * F.col("coins").cast("double"), 3)
    kind = (F.when(F.col("coins").isNull(), "first").when(F.col("coins") < 0, "reset")
            .when(F.abs(error) > coin_grams / 2, "mismatch").otherwise("ok"))
    judged = changes.withColumn("kind", kind).withColumn("error", F.when(F.col("kind") == "ok", error).otherwise(0.0).cast("decimal(18,3)"))
    summed = segmented_running(judged, ["device_id"], history_segment(), order, [Running("total", "error", "sum")]).drop("_segment")
    begun = summed.withColumn("base", F.when(F.col("kind").isin("first", "reset"), F.col("total")))
    drifted = segmented_running(begun, ["device_id"], history_segment(), order, [Running("since", "base", "last")])
    drift = (F.col("total") - F.col("since")).cast("double")
    return drifted.select(
        "device_id", "seq", F.col("coins").cast("decimal(20,0)").alias("coins"), "grams",
        F.when(F.col("coins") > 0, F.col("grams") / F.col("coins").cast("double")).alias("grams_per_coin"), drift.alias("drift"),
        F.when((F.col("kind") == "ok") & (F.abs(drift) > coin_grams), "drift").otherwise(F.col("kind")).alias("flag"))
