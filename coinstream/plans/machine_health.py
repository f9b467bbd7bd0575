"""What goes wrong inside a machine: blocked beams, coins that were never reported, drifting clocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstream.functions.timefmt import utc_micros
from coinstream.operators import beams, triggers
from coinstream.operators.beams import BOXES
from coinstream.operators.owners import with_owner
from coinstream.operators.scan import Running, segmented_running
from coinstream.plans import firmware
from coinstream.session import scratch_table
from coinstream.sources.tables import read_table

BLOCKED_TICKS = 50  # about five seconds; a passing coin takes a few ticks
SEGMENT_TICKS = 1 << 16


def boot_ends(samples: DataFrame, *columns: str, weight: Column | None = None) -> DataFrame:
    """Per boot its machine and the tick and columns of its first and its last sample.

    The machine is the one that logged most of the boot's rows, the smallest id on ties. ``weight`` is
    the number of samples that each row stands for, by default one.
    """
    at = F.struct("tick", *columns)
    parts = samples.groupBy("boot_id", "device_id").agg(F.sum(F.lit(1) if weight is None else weight).alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))
    return parts.groupBy("boot_id").agg(
        F.max_by("device_id", F.struct(F.col("n"), -F.col("device_id"))).alias("device_id"),
        F.min("first").alias("first"), F.max("last").alias("last"))


def level_changes(scan: DataFrame) -> DataFrame:
    """Mark in a column _wanted the samples before and after each change of a beam's level."""
    order = Window.partitionBy("boot_id", "_segment").orderBy("tick")
    changed = lambda k, neighbour: F.coalesce(neighbour != F.col(f"ir_{k}"), F.lit(False))
    marks = [changed(k, F.col(f"prev_{k}")) | changed(k, F.lead(f"ir_{k}").over(order)) for k in BOXES]
    return scan.withColumn("_wanted", marks[0] | marks[1] | marks[2])


def blockage_table(scan: DataFrame, min_ticks: int = BLOCKED_TICKS) -> DataFrame:
    """One row per unbroken series of blocked samples of a box that lasts ``min_ticks`` or longer.

    ``scan`` needs only the samples that :func:`level_changes` marks. The start of a blockage is carried
    along the boot to the sample that ends it, segment by segment.
    """
    fell = {k: F.when((F.col(f"prev_{k}") == 1) & (F.col(f"ir_{k}") == 0), 1).otherwise(0) for k in BOXES}

    def start(k: int):
        before = sum(F.col(f"count_{j}") - fell[j] for j in BOXES if j != k)
        begins = (F.col(f"ir_{k}") == 0) & (F.coalesce(f"prev_{k}", F.lit(1)) == 1)
        return F.when(begins, F.struct("tick", "sample_ts", before.alias("before"))).alias(f"start_{k}")

    here = F.struct("tick", "sample_ts", *[f"count_{k}" for k in BOXES]).alias("here")
    rows = scan.select("boot_id", "tick", *[f"ir_{k}" for k in BOXES], *[f"prev_{k}" for k in BOXES], here, *[start(k) for k in BOXES])
    carried = segmented_running(
        rows, ["boot_id"], F.floor(F.col("tick") / SEGMENT_TICKS).cast("long"), ["tick"],
        [Running("previous", "here", "last", inclusive=False), *[Running(f"from_{k}", f"start_{k}", "last") for k in BOXES]])

    def series(end: str, ended) -> list:
        others = lambda k: sum(F.col(f"{end}.count_{j}") for j in BOXES if j != k)
        return F.filter(F.array(*[
            F.struct(F.lit(k).alias("box"), ended(k).alias("ended"), F.col(f"from_{k}").alias("start"),
                     F.col(f"{end}.tick").alias("end_tick"), F.col(f"{end}.sample_ts").alias("end_ts"),
                     (others(k) - F.col(f"from_{k}.before")).cast("long").alias("other_coins"))
            for k in BOXES]), lambda s: s["ended"])

    released = carried.select("boot_id", F.inline(series("previous", lambda k: (F.col(f"ir_{k}") == 1) & (F.col(f"prev_{k}") == 0))),
                              F.lit(True).alias("cleared"))
    final = carried.groupBy("boot_id").agg(
        F.max_by(F.struct("here", *[f"ir_{k}" for k in BOXES], *[f"from_{k}" for k in BOXES]), "tick").alias("last")).select("boot_id", "last.*")
    blocked = final.select("boot_id", F.inline(series("here", lambda k: F.col(f"ir_{k}") == 0)), F.lit(False).alias("cleared"))
    ticks = F.col("end_tick") - F.col("start.tick") + 1
    found = released.union(blocked).withColumn("ticks", ticks).where(F.col("ticks") >= min_ticks)
    return with_owner(found, scan, weight=F.col("samples")).select(
        "boot_id", "box", F.col("start.tick").alias("start_tick"), "device_id", "end_tick", "ticks",
        F.col("start.sample_ts").alias("start_ts"), "end_ts", "other_coins", "cleared")


def beam_blockages(spark: SparkSession, root: str) -> DataFrame:
    """Times when a coin or dirt kept a box's beam blocked, so that further coins in it went uncounted."""
    return blockage_table(scratch_table(beams.selected_scan(read_table(spark, root, "beam_samples"), level_changes)))


def unreported_table(scan: DataFrame, snapshots: DataFrame, boots: DataFrame) -> DataFrame:
    """Per boot the coins counted since its last snapshot, and whether a restart has lost them.

    ``scan`` needs only the ends of each boot's segments, as :func:`beams.thin_out` leaves them.
    """
    counts = [f"count_{k}" for k in BOXES]
    reported = snapshots.groupBy("boot_id").agg(F.max(F.struct("tick", *counts)).alias("reported"))
    started = F.struct("boot_ts", "boot_id")
    newest = boots.groupBy("device_id").agg(F.max(started).alias("newest"))
    restarted = boots.join(newest, "device_id").select("boot_id", (started < F.col("newest")).alias("lost"))
    left = [(F.col(f"last.{c}") - F.coalesce(f"reported.{c}", F.lit(0))).cast("long").alias(f"coins_{c[-1]}") for c in counts]
    joined = boot_ends(scan, *counts, weight=F.col("samples")).join(reported, "boot_id", "left").join(restarted, "boot_id", "left").select(
        "boot_id", "device_id", F.col("reported.tick").alias("last_report_tick"), *left, F.coalesce("lost", F.lit(False)).alias("lost"))
    coins = [F.col(f"coins_{k}") for k in BOXES]
    return joined.select(
        "boot_id", "device_id", "last_report_tick", *coins, sum(coins[1:], coins[0]).alias("coins_total"),
        beams.coin_value(*coins).cast("long").alias("value"), "lost")


def unreported_coins(spark: SparkSession, root: str) -> DataFrame:
    """Coins that each boot counted but never reported; dashboards lack their money."""
    # The replay and the final counts both look at few samples, so the scan runs once and only those are stored.
    scanned = scratch_table(beams.thin_out(firmware.scan(spark, root), triggers.may_fire))
    snapshots = triggers.snapshot_trigger(firmware.firings(spark, root, scanned))
    return unreported_table(scanned, snapshots, read_table(spark, root, "boots"))


def clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the machine's own clock is off at the start and the end of each boot, and its drift."""
    ends = boot_ends(firmware.read_samples(spark, root), "sample_ts").join(read_table(spark, root, "boots").select("boot_id", "boot_ts"), "boot_id")
    device = lambda end: utc_micros(F.col("boot_ts")) + (F.floor(F.col(f"{end}.tick") / 10) + 1) * 1_000_000
    offset = lambda end: device(end) - F.unix_micros(f"{end}.sample_ts")
    seconds = lambda micros: F.round(micros / 1_000_000, 6)
    timed = ends.select(
        "boot_id", "device_id", seconds(offset("first")).alias("start_offset_s"), seconds(offset("last")).alias("end_offset_s"),
        seconds(offset("last") - offset("first")).alias("drift_s"),
        seconds(F.unix_micros("last.sample_ts") - F.unix_micros("first.sample_ts")).alias("elapsed_s"))
    return timed.withColumn("drift_per_hour", F.try_divide(F.col("drift_s") * 3600, F.col("elapsed_s")))


# Reference SQL for DuckDB over the raw tables.
_OWNERS_CTE = """
owners AS (
    SELECT boot_id, arg_max(device_id, (n, -device_id)) AS device_id
    FROM (SELECT boot_id, device_id, count(*) AS n FROM clean GROUP BY ALL) GROUP BY boot_id
)
"""

BEAM_BLOCKAGES_SQL = f"""
WITH {firmware.CLEAN_SAMPLES_CTE}, {_OWNERS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY boot_id, box ORDER BY tick)
            - row_number() OVER (PARTITION BY boot_id, box, level ORDER BY tick) AS island
    FROM levels
),
blocked AS (
    SELECT boot_id, box, min(tick) AS start_tick, max(tick) AS end_tick, arg_min(sample_ts, tick) AS start_ts, arg_max(sample_ts, tick) AS end_ts
    FROM islands WHERE level = 0 GROUP BY boot_id, box, island
)
SELECT b.boot_id, b.box, start_tick, device_id, end_tick, end_tick - start_tick + 1 AS ticks, start_ts, end_ts,
    (SELECT count(*) FROM falls f WHERE f.boot_id = b.boot_id AND f.box <> b.box AND f.tick BETWEEN start_tick AND end_tick) AS other_coins,
    end_tick < (SELECT max(tick) FROM clean c WHERE c.boot_id = b.boot_id) AS cleared
FROM blocked b JOIN owners o ON o.boot_id = b.boot_id
WHERE end_tick - start_tick + 1 >= {BLOCKED_TICKS}
"""

CLOCK_DRIFT_SQL = f"""
WITH {firmware.CLEAN_SAMPLES_CTE}, {_OWNERS_CTE},
offsets AS (
    SELECT c.boot_id, c.tick, epoch_us(c.sample_ts) AS sampled, epoch_us(b.boot_ts) + (c.tick // 10 + 1) * 1000000 - epoch_us(c.sample_ts) AS ahead
    FROM clean c JOIN boots b ON b.boot_id = c.boot_id
),
ends AS (
    SELECT boot_id, arg_min(ahead, tick) AS a, arg_max(ahead, tick) AS b, arg_max(sampled, tick) - arg_min(sampled, tick) AS elapsed
    FROM offsets GROUP BY boot_id
)
SELECT e.boot_id, device_id, a / 1e6 AS start_offset_s, b / 1e6 AS end_offset_s, (b - a) / 1e6 AS drift_s, elapsed / 1e6 AS elapsed_s,
    CASE WHEN elapsed <> 0 THEN (b - a) * 3600.0 / elapsed END AS drift_per_hour
FROM ends e JOIN owners o ON o.boot_id = e.boot_id
"""
