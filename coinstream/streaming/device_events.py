"""Firmware events (cart dispatches and snapshot records) emitted continuously from beam samples.

Samples arrive out of tick order, repeated and late without limit, yet once they are consumed the
sinks must hold exactly the events of a replay of the whole log. Each micro-batch:

1. replays the firmware for the boots it touched. A boot has a settled state, its levels, counts
   and marks at a tick some hours back. Samples after that tick are replayed from the state; an
   older sample makes the boot start over from its first tick. No sample is too late to count;
   how far back states are kept only decides how much is replayed;
2. replaces the boots' events after the tick that their replay began from, in the tables of
   events, snapshots, wire bodies, dispatches and cart commands. Events that a late sample changes
   are thereby corrected in the sinks, and a repeated micro-batch writes the same rows again;
3. moves samples that are settled now from the table of recent samples to an archive, which only
   boots that start over read. So what a batch reads does not grow with the length of the history.

The steps are written in this order, each idempotent: a batch that is repeated after a failure
finds either the old state with all of its samples or the new one, and ends with the same tables.

Tables are bucketed by boot, so a micro-batch rewrites a bounded number of folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstream.operators import beams, loadcell, triggers
from coinstream.plans.firmware import snapshot_bodies
from coinstream.session import scratch_scope, scratch_table
from coinstream.sources.sinks import table_exists
from coinstream.sources.tables import read_table, read_table_stream
from coinstream.streaming.runner import run_batches, stream_paths

SETTLE_AFTER_S = 6 * 3600
STORE_BUCKETS = 64
RECORD_COLUMNS = [
    "device_id", "boot_id", "tick", "ts", "count_total", "count_1", "count_2", "count_3",
    "weight_1", "weight_2", "weight_3", "errors", "cart_position", "cart_moving",
]


def _bucket():
    return F.pmod(F.xxhash64("boot_id"), F.lit(STORE_BUCKETS)).cast("int")


def _rewrite(df: DataFrame, path: str) -> None:
    """Replace the buckets that ``df`` has rows for; each is written by one task, into one file."""
    writer = df.repartition(STORE_BUCKETS, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(path)


def _replace(spark: SparkSession, path: str, fresh: DataFrame, begun: DataFrame, buckets: list[int]) -> None:
    """Put ``fresh`` in place of what the replayed boots had after the tick their replay began from.

    ``begun`` has a boot_id and that tick (null: from the start) for each of them. A row without a
    boot for each bucket replaces it even when no event is left in it.
    """
    markers = spark.createDataFrame([(b,) for b in buckets], "bucket int")
    merged = fresh.withColumn("bucket", _bucket()).unionByName(markers, allowMissingColumns=True)
    if table_exists(spark, path):
        old = spark.read.schema(merged.schema).parquet(path).where(F.col("bucket").isin(buckets) & F.col("boot_id").isNotNull())
        replayed = begun.select("boot_id", F.coalesce("_from", F.lit(-1)).alias("_from"))
        kept = old.join(replayed, "boot_id", "left").where(F.col("_from").isNull() | (F.col("tick") <= F.col("_from")))
        # Stored first: the write replaces the very partitions that it reads.
        merged = scratch_table(merged.unionByName(kept.select(*merged.columns)))
    _rewrite(merged, path)


def read_sink(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables that the stream keeps: snapshots, snapshot_bodies, dispatches or commands."""
    _, output = stream_paths(spark, "device_events", root)
    return spark.read.parquet(f"{output}/{name}").where("boot_id is not null").drop("bucket")


COMMAND_SCHEMA = "device_id bigint, boot_id bigint, tick bigint, ts timestamp_ntz, payload string"
STATE_COLUMNS = [
    "device_id", "boot_id", "tick", "ir_1", "ir_2", "ir_3", "count_1", "count_2", "count_3",
    "snapshot_mark", "dispatch_marks",
]


def _settle(
    spark: SparkSession,
    path: str,
    scanned: DataFrame,
    computed: DataFrame,
    start: DataFrame | None,
    begun: DataFrame,
    horizon,
    buckets: list[int],
) -> DataFrame:
    """Advance each replayed boot's settled state to its last tick older than the horizon.

    A boot settles up to the tick before its first sample newer than the horizon, as few samples
    arrive later than that; one that does makes the boot start over, and its old state goes. The
    state is the tick's levels and counts and the marks after it, which the next replay of the boot
    starts from. States live in hash buckets; the touched ones are rewritten with the other boots'
    states as they were. Returns the states of the touched buckets.
    """
    pending = scanned.where(F.col("sample_ts") > horizon).groupBy("boot_id").agg(F.min("tick").alias("_open"))
    ready = scanned.join(pending, "boot_id", "left").where(F.col("_open").isNull() | (F.col("tick") < F.col("_open")))
    last = ready.groupBy("boot_id").agg(
        F.max_by(F.struct("device_id", "tick", "ir_1", "ir_2", "ir_3", "count_1", "count_2", "count_3"), "tick").alias("s")
    ).select("boot_id", *[F.col(f"s.{c}").alias(c) for c in ("device_id", "tick", "ir_1", "ir_2", "ir_3", "count_1", "count_2", "count_3")])
    upto = computed.join(last.select("boot_id", F.col("tick").alias("_upto")), "boot_id").where(F.col("tick") <= F.col("_upto"))
    snap = upto.where(F.col("kind") == "snapshot").groupBy("boot_id").agg(F.max_by("count_total", "tick").alias("_snap"))
    disp = upto.where(F.col("kind") == "dispatch").groupBy("boot_id").agg(
        *[F.max_by(F.when(F.col("box") == k, F.col("count")), F.when(F.col("box") == k, F.col("tick"))).alias(f"_d{k}")
          for k in beams.BOXES]
    )
    advanced = last.join(snap, "boot_id", "left").join(disp, "boot_id", "left")
    if start is not None:
        before = start.select(
            "boot_id", F.col("snapshot_mark").alias("_old_snap"), F.col("dispatch_marks").alias("_old_disp")
        )
        advanced = advanced.join(before, "boot_id", "left")
    else:
        advanced = advanced.select(
            "*", F.lit(None).cast("long").alias("_old_snap"), F.lit(None).cast("array<long>").alias("_old_disp")
        )
    new_states = advanced.select(
        "device_id", "boot_id", "tick", "ir_1", "ir_2", "ir_3", "count_1", "count_2", "count_3",
        F.coalesce("_snap", "_old_snap", F.lit(0)).cast("long").alias("snapshot_mark"),
        F.array(
            *[F.coalesce(F.col(f"_d{k}"), F.col("_old_disp")[k - 1], F.lit(0)).cast("long") for k in beams.BOXES]
        ).alias("dispatch_marks"),
    )
    states = new_states
    if table_exists(spark, path):
        # Boots that neither advanced nor started over keep the state they had.
        replaced = new_states.select("boot_id").union(begun.where("_from is null").select("boot_id"))
        kept = spark.read.parquet(path).where(F.col("bucket").isin(buckets) & F.col("boot_id").isNotNull()).join(replaced, "boot_id", "left_anti")
        states = states.unionByName(kept.select(*STATE_COLUMNS))
    markers = spark.createDataFrame([(b,) for b in buckets], "bucket int")
    states = scratch_table(states.withColumn("bucket", _bucket()))
    _rewrite(states.unionByName(markers, allowMissingColumns=True), path)
    return states


def _archive_settled(
    spark: SparkSession, pool: DataFrame, archived: DataFrame | None, states: DataFrame, buckets: list[int], recent: str, archive: str
) -> None:
    """Keep only samples behind their boot's settled tick in the touched buckets of recent samples.

    Those of ``archived`` that a boot's new state does not cover become recent again.
    """
    settled = states.select("boot_id", F.col("tick").alias("_settled"))
    done = F.coalesce(F.col("tick") <= F.col("_settled"), F.lit(False))
    split = lambda rows, kept: rows.join(settled, "boot_id", "left").where(kept).drop("_settled")
    left = split(pool if archived is None else pool.unionByName(archived), ~done)
    markers = spark.createDataFrame([(b,) for b in buckets], "bucket int")
    # Stored first: the write replaces the very partitions that it reads.
    left = scratch_table(left.unionByName(markers, allowMissingColumns=True))
    # Dealt by bucket in parts of moderate size, so that no task has to sort more rows than it can hold.
    split(pool, done).hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(archive)
    _rewrite(left, recent)


def _state_borders(horizon: Column) -> Callable[[DataFrame], DataFrame]:
    """Mark in a column _wanted what a replay needs: where a trigger could fire, and where settled samples end."""
    order = Window.partitionBy("boot_id", "_segment").orderBy("tick")
    late = F.coalesce(F.col("sample_ts") > horizon, F.lit(False))
    differs = lambda neighbour: F.coalesce(neighbour != late, F.lit(False))
    border = differs(F.lag(late).over(order)) | differs(F.lead(late).over(order))
    return lambda scan: triggers.may_fire(scan.withColumn("_border", border)).withColumn("_wanted", F.col("_wanted") | F.col("_border")).drop("_border")


def stream_device_events(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    settle_after_s: int = SETTLE_AFTER_S,
) -> DataFrame:
    """Run the firmware over the beam sample stream; returns the rows of the snapshot sink."""
    checkpoint, output = stream_paths(spark, "device_events", root)
    recent, archive, settled = f"{output}/recent_samples", f"{output}/archived_samples", f"{output}/settled"
    signed = loadcell.signed_samples(read_table(spark, root, "load_cell_samples"))
    tares = loadcell.tare_offset(signed.where(F.col("sample_no") <= loadcell.TARE_SAMPLES[1]))
    calibrated = loadcell.calibrate_weight(loadcell.block_average(signed), tares)
    boots = read_table(spark, root, "boots")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = scratch_table(batch.groupBy("boot_id").agg(F.min("tick").alias("_oldest"), F.max("received_at").alias("_newest")))
        if arrived.isEmpty():
            return
        buckets = [r["bucket"] for r in arrived.select(_bucket().alias("bucket")).distinct().collect()]
        horizon = F.lit(arrived.agg(F.max("_newest")).first()[0]).cast("timestamp") - F.make_dt_interval(secs=F.lit(settle_after_s))
        pool = batch.withColumn("bucket", _bucket())
        if table_exists(session, recent):
            pool = pool.unionByName(session.read.schema(pool.schema).parquet(recent).where(F.col("bucket").isin(buckets) & F.col("boot_id").isNotNull()))
        # Replay each touched boot only after its settled tick, from the state kept there.
        start, again = None, None
        begun = arrived.select("boot_id", F.lit(None).cast("long").alias("_from"))
        if table_exists(session, settled):
            states = scratch_table(session.read.parquet(settled).where(F.col("bucket").isin(buckets)).join(arrived, "boot_id"))
            start = states.where(F.col("_oldest") > F.col("tick")).select(*STATE_COLUMNS)
            begun = scratch_table(arrived.join(start.select("boot_id", F.col("tick").alias("_from")), "boot_id", "left").select("boot_id", "_from"))
            restarted = states.where(F.col("_oldest") <= F.col("tick")).select("boot_id", "bucket")
            late = [r["bucket"] for r in restarted.select("bucket").distinct().collect()]
            if late and table_exists(session, archive):
                archived = session.read.schema(pool.schema).parquet(archive).where(F.col("bucket").isin(late))
                again = archived.join(restarted.select("boot_id"), "boot_id", "left_semi")
        affected = (pool if again is None else pool.unionByName(again)).drop("bucket").join(begun, "boot_id").where(F.col("_from").isNull() | (F.col("tick") > F.col("_from"))).drop("_from")
        scanned = scratch_table(beams.selected_scan(affected, _state_borders(horizon), start))
        computed = scratch_table(triggers.fold_triggers(scanned, start=start))
        snaps, dispatches = triggers.snapshot_trigger(computed), triggers.dispatch_trigger(computed)
        ticks = snaps.select("device_id", "boot_id", "tick")
        held = loadcell.hold_weight(ticks, weights.join(arrived.select("boot_id"), "boot_id", "left_semi"))
        records = scratch_table(triggers.assemble_snapshots(
            snaps, dispatches, held, beams.stamp_ticks(ticks, boots)).select(*RECORD_COLUMNS))
        times = beams.stamp_ticks(dispatches, boots).select("boot_id", "tick", F.col("device_ts").alias("ts"))
        commands = dispatches.join(times, ["boot_id", "tick"]).select(
            "device_id", "boot_id", "tick", "ts", F.concat(F.lit("START_TRACK_"), F.col("box").cast("string")).alias("payload"))
        for name, fresh in (("snapshots", records), ("snapshot_bodies", snapshot_bodies(records)), ("dispatches", dispatches), ("commands", commands)):
            _replace(session, f"{output}/{name}", fresh, begun, buckets)
        states = _settle(session, settled, scanned, computed, start, begun, horizon, buckets)
        _archive_settled(session, pool, again, states, buckets, recent, archive)

    samples = read_table_stream(spark, root, "beam_samples", max_files_per_trigger)
    with scratch_scope():
        # Stored once for all batches, which would each go through the whole load-cell log otherwise.
        weights = scratch_table(calibrated.select("boot_id", "tick", "grams"))
        run_batches(samples, update, checkpoint, "stream_device_events")
    if not table_exists(spark, f"{output}/snapshots"):
        return _empty_records(spark)
    return read_sink(spark, root, "snapshots").select(*RECORD_COLUMNS)


def stream_cart_commands(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the same stream; returns the command log, one START_TRACK command per dispatch."""
    stream_device_events(spark, root, max_files_per_trigger)
    _, output = stream_paths(spark, "device_events", root)
    if not table_exists(spark, f"{output}/commands"):
        return spark.createDataFrame([], COMMAND_SCHEMA)
    return read_sink(spark, root, "commands").select("device_id", "boot_id", "tick", "ts", "payload")


def _empty_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "device_id bigint, boot_id bigint, tick bigint, ts timestamp_ntz, count_total bigint, count_1 bigint, "
        "count_2 bigint, count_3 bigint, weight_1 double, weight_2 double, weight_3 double, errors bigint, "
        "cart_position int, cart_moving boolean",
    )
