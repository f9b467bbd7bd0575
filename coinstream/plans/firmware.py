"""Device-side jobs over raw beam and load-cell logs, each a function of (spark, root).

They replay what the firmware computes on the machine, for a whole fleet at once: clean
samples, coins, counts, weights, snapshot and dispatch triggers, and the records and commands
the machines emit; plus validation reports and arrival statistics over the same logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.functions.timefmt import utc_date, utc_hour, wire_time
from coinstream.operators import beams, loadcell, triggers
from coinstream.operators.cleaning import materialize
from coinstream.operators.owners import with_owner
from coinstream.operators.scan import Running, number_rows, segmented_running
from coinstream.session import input_tag, work_path
from coinstream.sources.sinks import append_new, write_table
from coinstream.sources.tables import read_table

PERCENTILE_ACCURACY = 10_000
LATE_AFTER_SECONDS = 60
JUMP_UNITS = 1_000_000


def _raw_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "beam_samples")


def scan(spark: SparkSession, root: str) -> DataFrame:
    return beams.sample_scan(_raw_samples(spark, root))


def _signed(spark: SparkSession, root: str) -> DataFrame:
    return loadcell.signed_samples(read_table(spark, root, "load_cell_samples"))


def _weights(spark: SparkSession, root: str) -> DataFrame:
    signed = _signed(spark, root)
    return loadcell.calibrate_weight(loadcell.block_average(signed), loadcell.tare_offset(signed))


def _boots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "boots")


def firings(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """Every snapshot and dispatch firing of the replayed firmware, with its sample time.

    A job that has stored the samples that :func:`triggers.may_fire` marks gives them as ``scanned``.
    """
    return _events(spark, root, scanned)


def _events(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """Every trigger firing, checkpointed to the shared folder.

    Snapshots, dispatches, records and commands all branch off the firings; the checkpoint runs
    the fold once and lets a lost executor re-read the firings instead of replaying the logs.
    """
    return materialize(triggers.trigger_events(scan(spark, root) if scanned is None else scanned))


# ---- beam samples --------------------------------------------------------------------------


def read_samples(spark: SparkSession, root: str) -> DataFrame:
    """One clean beam sample per boot and tick, with flag defaults."""
    return beams.read_samples(_raw_samples(spark, root))


def detect_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every beam level transition per box: falls (coins) and rises."""
    return beams.detect_edges(scan(spark, root))


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative coin counts per box and overall at every clean sample."""
    return beams.running_counts(scan(spark, root))


def stamp_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Device-clock time of every clean sample."""
    return beams.stamp_ticks(read_samples(spark, root).select("device_id", "boot_id", "tick"), _boots(spark, root))


def snapshot_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Ticks on which each machine reports a snapshot."""
    return triggers.snapshot_trigger(_events(spark, root))


def dispatch_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Ticks on which each machine sends its cart to a box."""
    return triggers.dispatch_trigger(_events(spark, root))


def attach_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Cart fields of every snapshot from a dispatch on the same tick."""
    events = _events(spark, root)
    return triggers.attach_dispatch(triggers.snapshot_trigger(events), triggers.dispatch_trigger(events))


def assembled(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The assembled snapshot records and the dispatches of every boot."""
    events = _events(spark, root)
    snaps = triggers.snapshot_trigger(events)
    dispatches = triggers.dispatch_trigger(events)
    ticks = snaps.select("device_id", "boot_id", "tick")
    held = loadcell.hold_weight(ticks, _weights(spark, root))
    stamps = beams.stamp_ticks(ticks, _boots(spark, root))
    return triggers.assemble_snapshots(snaps, dispatches, held, stamps), dispatches


def assemble_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The eleven-field snapshot record for every snapshot firing."""
    return assembled(spark, root)[0]


def snapshot_bodies(records: DataFrame) -> DataFrame:
    """Records in the machines' JSON wire format, with the day of their time."""
    body = F.to_json(
        F.struct(
            F.col("count_total").alias("conteo_global"),
            wire_time(F.col("ts")).alias("fecha_hora_recoleccion"),
            F.col("weight_1").alias("caja1"),
            F.col("weight_2").alias("caja2"),
            F.col("weight_3").alias("caja3"),
            F.col("count_1").alias("conteo_caja1"),
            F.col("count_2").alias("conteo_caja2"),
            F.col("count_3").alias("conteo_caja3"),
            F.col("errors").alias("errores_clasificacion"),
            F.col("cart_position").alias("posicion_carro"),
            F.col("cart_moving").alias("movimiento_carro"),
        ),
        {"ignoreNullFields": "false"},
    )
    return records.select("device_id", "boot_id", "tick", F.to_date("ts").alias("day"), body.alias("body"))


def dispatch_commands(dispatches: DataFrame, boots: DataFrame) -> DataFrame:
    """One START_TRACK command per dispatch, with the time of its boot."""
    stamped = beams.stamp_ticks(dispatches.select("device_id", "boot_id", "tick", "box"), boots).join(
        dispatches.select("boot_id", "tick", "box"), ["boot_id", "tick"]
    )
    return stamped.join(boots.select("boot_id", "boot_ts"), "boot_id", "left").select(
        "device_id",
        "boot_id",
        "tick",
        "boot_ts",
        F.col("device_ts").alias("ts"),
        F.concat(F.lit("START_TRACK_"), F.col("box").cast("string")).alias("payload"),
    )


def read_commands(spark: SparkSession, path: str) -> DataFrame:
    """The stored commands, numbered per machine in (boot_ts, boot_id, tick) order.

    The store holds no numbers: a boot that arrives late belongs between commands that are there already.
    """
    stored = spark.read.parquet(path)
    numbered = number_rows(stored, ["device_id"], ["boot_ts", "boot_id", "tick"], "seq")
    return numbered.select("device_id", "seq", "ts", "payload", "boot_id", "tick")


def _store(spark: SparkSession, root: str, name: str) -> str:
    return work_path(spark, "device_output", input_tag(root), name)


def append_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Append assembled snapshots as wire JSON to the day-partitioned store, each exactly once."""
    path = _store(spark, root, "snapshots")
    bodies = snapshot_bodies(assemble_snapshots(spark, root))
    append_new(bodies, path, ["boot_id", "tick"], partition_by="day")
    return spark.read.parquet(path).select("device_id", "boot_id", "tick", F.col("day").cast("date"), "body")


def append_commands(spark: SparkSession, root: str) -> DataFrame:
    """Append one START_TRACK command per dispatch to the command log, each exactly once."""
    path = _store(spark, root, "command_log")
    commands = dispatch_commands(dispatch_trigger(spark, root), _boots(spark, root))
    append_new(commands, path, ["boot_id", "tick"])
    return read_commands(spark, path)


def firmware_replay(spark: SparkSession, root: str) -> DataFrame:
    """Whole device job: raw logs to snapshot records and cart commands, written as tables."""
    records, dispatches = assembled(spark, root)
    out = _store(spark, root, "replay")
    written = write_table(records, f"{out}/records")
    append_new(snapshot_bodies(written), _store(spark, root, "snapshots"), ["boot_id", "tick"], partition_by="day")
    append_new(dispatch_commands(dispatches, _boots(spark, root)), _store(spark, root, "command_log"), ["boot_id", "tick"])
    return written


def boot_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per boot with clean samples: time covered, samples, coins per box and their value."""
    scanned = scan(spark, root)
    per_boot = scanned.groupBy("boot_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("sample_ts").alias("first_ts"),
        F.max("sample_ts").alias("last_ts"),
        *[F.max(f"count_{k}").alias(f"coins_{k}") for k in beams.BOXES],
    )
    owned = with_owner(per_boot, scanned)
    joined = owned.join(_boots(spark, root).select("boot_id", "boot_ts", "firmware"), "boot_id", "left")
    return joined.select(
        "boot_id",
        "device_id",
        "boot_ts",
        "firmware",
        "samples",
        "first_ts",
        "last_ts",
        "coins_1",
        "coins_2",
        "coins_3",
        (F.col("coins_1") + F.col("coins_2") + F.col("coins_3")).alias("coins_total"),
        beams.coin_value(F.col("coins_1"), F.col("coins_2"), F.col("coins_3")).cast("long").alias("value"),
    )


def hourly_coin_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Coins and money per machine and UTC clock hour, from beam falls."""
    fall_rows = beams.falls(scan(spark, root))
    return beams.arrivals_by_hour(fall_rows, utc_hour(F.col("sample_ts")))


def coin_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds between consecutive coins per box."""
    fall_rows = beams.falls(scan(spark, root))
    previous = segmented_running(
        fall_rows,
        ["boot_id", "box"],
        beams.tick_segment(F.col("tick")),
        ["tick"],
        [Running("_prev_ts", "sample_ts", "last", inclusive=False)],
    )
    gaps = previous.select(
        "box",
        ((F.unix_micros("sample_ts") - F.unix_micros("_prev_ts")) / F.lit(1e6)).alias("gap"),
    ).where(F.col("gap").isNotNull())
    stats = gaps.groupBy("box").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    boxes = fall_rows.sparkSession.createDataFrame([(k,) for k in beams.BOXES], "box int")
    joined = boxes.join(stats, "box", "left")
    return joined.select(
        "box",
        F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: exact coins and an approximate count of machines that received coins."""
    fall_rows = beams.falls(scan(spark, root))
    per_day = fall_rows.groupBy(utc_date(F.col("sample_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("coins"),
        F.approx_count_distinct("device_id", 0.01).alias("active_devices"),
    )
    return per_day.select("day", "coins", F.greatest(F.col("active_devices"), F.lit(1)).cast("long").alias("active_devices"))


def sample_quality_table(raw: DataFrame) -> DataFrame:
    """Validation of beam sample logs per boot."""
    levels_null = F.col("ir_1").isNull() | F.col("ir_2").isNull() | F.col("ir_3").isNull()
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_tick = per_row.groupBy("boot_id", "tick").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(levels_null, F.col("_copies")).otherwise(0)).alias("_null_rows"),
        F.sum(
            F.when(
                F.unix_micros("received_at") - F.unix_micros("sample_ts") > F.lit(LATE_AFTER_SECONDS * 1_000_000),
                F.col("_copies"),
            ).otherwise(0)
        ).alias("_late"),
        F.sum(F.when(F.col("send_ok").isNull() | F.col("link_up").isNull(), F.col("_copies")).otherwise(0)).alias(
            "_unknown"
        ),
    )
    per_boot = per_tick.groupBy("boot_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("_distinct_rows"),
        F.count(F.when(F.col("_distinct") > 1, 1)).alias("conflicting_ticks"),
        F.sum("_null_rows").alias("null_level_rows"),
        F.max("tick").alias("_max_tick"),
        F.count(F.lit(1)).alias("_ticks"),
        F.sum("_late").alias("late_rows"),
        F.sum("_unknown").alias("unknown_flags"),
    )
    return with_owner(per_boot, raw).select(
        "boot_id",
        "device_id",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("conflicting_ticks").cast("long"),
        F.col("null_level_rows").cast("long"),
        (F.col("_max_tick") + 1 - F.col("_ticks")).cast("long").alias("missing_ticks"),
        F.col("late_rows").cast("long"),
        F.col("unknown_flags").cast("long"),
    )


def sample_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation of beam sample logs per boot, written as a table."""
    out = work_path(spark, "quality", "beam_samples", input_tag(root))
    return write_table(sample_quality_table(_raw_samples(spark, root)), out)


# ---- load cell -----------------------------------------------------------------------------


def block_average(spark: SparkSession, root: str) -> DataFrame:
    """Signed load-cell words averaged in blocks of three after start-up."""
    return loadcell.block_average(_signed(spark, root))


def tare_offset(spark: SparkSession, root: str) -> DataFrame:
    """Each boot's scale zero offset."""
    return loadcell.tare_offset(_signed(spark, root))


def calibrate_weight(spark: SparkSession, root: str) -> DataFrame:
    """Grams per load-cell block."""
    return _weights(spark, root)


def round_weights(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated grams rounded to hundredths."""
    return loadcell.round_weights(_weights(spark, root))


def hold_weight(spark: SparkSession, root: str) -> DataFrame:
    """Weight in force at every clean beam sample."""
    ticks = read_samples(spark, root).select("device_id", "boot_id", "tick")
    return loadcell.hold_weight(ticks, _weights(spark, root))


def lowpass(spark: SparkSession, root: str) -> DataFrame:
    """Low-pass filtered load-cell signal of every boot."""
    return loadcell.lowpass(_signed(spark, root))


def load_cell_quality_table(raw: DataFrame) -> DataFrame:
    """Validation of load-cell logs per boot."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_sample = per_row.groupBy("boot_id", "sample_no").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count("word").alias("_words"),
        F.min("word").alias("_word"),
    )
    value = F.when(
        (F.col("_distinct") == 1) & F.col("_word").isNotNull(), F.col("_word")
    )
    signed = per_sample.select("*", F.when(value >= F.lit(1 << 23), value - F.lit(1 << 24)).otherwise(value).alias("_v"))
    # The previous present sample's value, carried as a struct so that a failed (null) value
    # still counts as the previous sample.
    previous = segmented_running(
        signed.withColumn("_vs", F.struct(F.col("_v").alias("v"))),
        ["boot_id"],
        F.floor(F.col("sample_no") / F.lit(loadcell.SEGMENT_TICKS)).cast("long"),
        ["sample_no"],
        [Running("_prev", "_vs", "last", inclusive=False)],
    )
    jumps = previous.select(
        "*",
        (
            (F.col("sample_no") >= loadcell.FIRST_BLOCK_SAMPLE)
            & (F.abs(F.col("_v") - F.col("_prev.v")) > F.lit(JUMP_UNITS))
        ).alias("_jump"),
    )
    per_boot = jumps.groupBy("boot_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("_distinct_rows"),
        F.count(F.when(F.col("_distinct") > 1, 1)).alias("conflicting"),
        F.count(F.when(F.col("_words") == 0, 1)).alias("failed"),
        F.max("sample_no").alias("_max"),
        F.count(F.lit(1)).alias("_samples"),
        F.count(F.when(F.col("_jump"), 1)).alias("jumps"),
    )
    return with_owner(per_boot, raw).select(
        "boot_id",
        "device_id",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("conflicting").cast("long"),
        F.col("failed").cast("long"),
        (F.col("_max") + 1 - F.col("_samples")).cast("long").alias("missing_samples"),
        F.col("jumps").cast("long"),
    )


def load_cell_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation of load-cell logs per boot, written as a table."""
    out = work_path(spark, "quality", "load_cell", input_tag(root))
    return write_table(load_cell_quality_table(read_table(spark, root, "load_cell_samples")), out)


# ---- reference SQL -----------------------------------------------------------------------------
# Plain SQL statements of what some of the jobs above return, written for DuckDB over the raw
# tables registered as views under their names. The tests run them next to the Spark jobs.

CLEAN_SAMPLES_CTE = """
complete_rows AS (
    SELECT DISTINCT device_id, boot_id, tick, sample_ts, received_at, ir_1, ir_2, ir_3, send_ok, link_up
    FROM beam_samples
    WHERE ir_1 IS NOT NULL AND ir_2 IS NOT NULL AND ir_3 IS NOT NULL
),
ranked_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY boot_id, tick
        ORDER BY received_at, ir_1, ir_2, ir_3, device_id, sample_ts,
                 send_ok NULLS FIRST, link_up NULLS FIRST
    ) AS pick
    FROM complete_rows
),
clean AS (
    SELECT device_id, boot_id, tick, sample_ts, ir_1, ir_2, ir_3,
           coalesce(send_ok, true) AS send_ok, coalesce(link_up, true) AS link_up
    FROM ranked_rows
    WHERE pick = 1
),
levels AS (
    SELECT device_id, boot_id, tick, sample_ts, 1 AS box, ir_1 AS level FROM clean
    UNION ALL SELECT device_id, boot_id, tick, sample_ts, 2, ir_2 FROM clean
    UNION ALL SELECT device_id, boot_id, tick, sample_ts, 3, ir_3 FROM clean
),
edges AS (
    SELECT device_id, boot_id, tick, sample_ts, box,
           CASE WHEN prev = 1 AND level = 0 THEN 'fall' WHEN prev = 0 AND level = 1 THEN 'rise' END AS direction
    FROM (SELECT *, lag(level) OVER (PARTITION BY boot_id, box ORDER BY tick) AS prev FROM levels)
),
falls AS (
    SELECT * FROM edges WHERE direction = 'fall'
),
counted AS (
    SELECT c.device_id, c.boot_id, c.tick, c.sample_ts,
           CAST(count(*) FILTER (WHERE f.box = 1) AS BIGINT) AS coins_1,
           CAST(count(*) FILTER (WHERE f.box = 2) AS BIGINT) AS coins_2,
           CAST(count(*) FILTER (WHERE f.box = 3) AS BIGINT) AS coins_3
    FROM clean c LEFT JOIN falls f ON f.boot_id = c.boot_id AND f.tick = c.tick
    GROUP BY c.device_id, c.boot_id, c.tick, c.sample_ts
)
"""

CLEAN_SAMPLES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT * FROM clean
"""

BEAM_EDGES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT device_id, boot_id, tick, CAST(box AS INTEGER) AS box, direction, sample_ts
FROM edges
WHERE direction IS NOT NULL
"""

RUNNING_COUNTS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
running AS (
    SELECT device_id, boot_id, tick,
           CAST(sum(coins_1) OVER w AS BIGINT) AS count_1,
           CAST(sum(coins_2) OVER w AS BIGINT) AS count_2,
           CAST(sum(coins_3) OVER w AS BIGINT) AS count_3
    FROM counted
    WINDOW w AS (PARTITION BY boot_id ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, count_1 + count_2 + count_3 AS count_total FROM running
"""

HOURLY_COIN_ARRIVALS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
hourly AS (
    SELECT device_id, date_trunc('hour', sample_ts) AS hour,
           CAST(count(*) FILTER (WHERE box = 1) AS BIGINT) AS coins_1,
           CAST(count(*) FILTER (WHERE box = 2) AS BIGINT) AS coins_2,
           CAST(count(*) FILTER (WHERE box = 3) AS BIGINT) AS coins_3
    FROM falls
    GROUP BY device_id, date_trunc('hour', sample_ts)
)
SELECT *, coins_1 + coins_2 + coins_3 AS coins_total,
       50 * coins_1 + 200 * coins_2 + 1000 * coins_3 AS value
FROM hourly
"""

BOOT_SESSIONS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
owners AS (
    SELECT boot_id, device_id FROM (
        SELECT boot_id, device_id,
               row_number() OVER (PARTITION BY boot_id ORDER BY count(*) DESC, device_id) AS pick
        FROM clean
        GROUP BY boot_id, device_id
    ) WHERE pick = 1
),
per_boot AS (
    SELECT boot_id, CAST(count(*) AS BIGINT) AS samples,
           min(sample_ts) AS first_ts, max(sample_ts) AS last_ts,
           CAST(sum(coins_1) AS BIGINT) AS coins_1, CAST(sum(coins_2) AS BIGINT) AS coins_2,
           CAST(sum(coins_3) AS BIGINT) AS coins_3
    FROM counted
    GROUP BY boot_id
)
SELECT p.boot_id, o.device_id, b.boot_ts, b.firmware, p.samples, p.first_ts, p.last_ts,
       p.coins_1, p.coins_2, p.coins_3, p.coins_1 + p.coins_2 + p.coins_3 AS coins_total,
       50 * p.coins_1 + 200 * p.coins_2 + 1000 * p.coins_3 AS value
FROM per_boot p JOIN owners o ON o.boot_id = p.boot_id LEFT JOIN boots b ON b.boot_id = p.boot_id
"""

STAMP_TICKS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT c.device_id, c.boot_id, c.tick, b.boot_ts + to_seconds(c.tick // 10 + 1) AS device_ts
FROM clean c LEFT JOIN boots b ON b.boot_id = c.boot_id
"""

SAMPLE_QUALITY_SQL = """
WITH copies AS (
    SELECT device_id, boot_id, tick, sample_ts, received_at, ir_1, ir_2, ir_3, send_ok, link_up,
           count(*) AS n
    FROM beam_samples
    GROUP BY ALL
),
owners AS (
    SELECT boot_id, device_id FROM (
        SELECT boot_id, device_id,
               row_number() OVER (PARTITION BY boot_id ORDER BY sum(n) DESC, device_id) AS pick
        FROM copies
        GROUP BY boot_id, device_id
    ) WHERE pick = 1
),
per_tick AS (
    SELECT boot_id, tick, sum(n) AS row_count, count(*) AS variants,
           sum(CASE WHEN ir_1 IS NULL OR ir_2 IS NULL OR ir_3 IS NULL THEN n ELSE 0 END) AS null_rows,
           sum(CASE WHEN received_at > sample_ts + INTERVAL 60 SECOND THEN n ELSE 0 END) AS late,
           sum(CASE WHEN send_ok IS NULL OR link_up IS NULL THEN n ELSE 0 END) AS unknown
    FROM copies
    GROUP BY boot_id, tick
)
SELECT boot_id, any_value(o.device_id) AS device_id,
       CAST(sum(row_count) AS BIGINT) AS rows,
       CAST(sum(row_count) - sum(variants) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) AS conflicting_ticks,
       CAST(sum(null_rows) AS BIGINT) AS null_level_rows,
       CAST(max(tick) + 1 - count(*) AS BIGINT) AS missing_ticks,
       CAST(sum(late) AS BIGINT) AS late_rows,
       CAST(sum(unknown) AS BIGINT) AS unknown_flags
FROM per_tick JOIN owners o USING (boot_id)
GROUP BY boot_id
"""

_SIGNED_LOAD_CELL_CTE = """
copies AS (
    SELECT device_id, boot_id, sample_no, word, count(*) AS n
    FROM load_cell_samples
    GROUP BY ALL
),
owners AS (
    SELECT boot_id, device_id FROM (
        SELECT boot_id, device_id,
               row_number() OVER (PARTITION BY boot_id ORDER BY sum(n) DESC, device_id) AS pick
        FROM copies
        GROUP BY boot_id, device_id
    ) WHERE pick = 1
),
samples AS (
    SELECT boot_id, sample_no, sum(n) AS row_count, count(*) AS variants, count(word) AS words,
           count(*) FILTER (WHERE word IS NULL) AS null_words, min(word) AS lo, max(word) AS hi
    FROM copies
    GROUP BY boot_id, sample_no
),
signed AS (
    SELECT s.*, o.device_id,
           CASE WHEN null_words = 0 AND lo = hi
                THEN CASE WHEN lo >= 8388608 THEN lo - 16777216 ELSE lo END END AS v,
           CASE WHEN variants = 1 AND null_words = 0
                THEN CASE WHEN lo >= 8388608 THEN lo - 16777216 ELSE lo END END AS checked_v
    FROM samples s JOIN owners o USING (boot_id)
),
blocks AS (
    SELECT min(device_id) AS device_id, boot_id, (sample_no - 24) // 3 AS block,
           CAST(count(v) AS INTEGER) AS n,
           CASE WHEN count(v) = 3 THEN avg(v) END AS mean
    FROM signed
    WHERE sample_no >= 24
    GROUP BY boot_id, (sample_no - 24) // 3
),
tare AS (
    SELECT min(device_id) AS device_id, boot_id,
           CAST(count(v) FILTER (WHERE sample_no BETWEEN 4 AND 23) AS INTEGER) AS n,
           avg(v) FILTER (WHERE sample_no BETWEEN 4 AND 23) AS "offset"
    FROM signed
    GROUP BY boot_id
),
grams AS (
    SELECT b.device_id, b.boot_id, b.block, 20 * b.block AS tick,
           CASE WHEN b.mean IS NULL OR t."offset" IS NULL THEN 0.0
                ELSE (b.mean - t."offset") / 992.0 END AS grams
    FROM blocks b LEFT JOIN tare t ON t.boot_id = b.boot_id
)
"""

BLOCK_AVERAGE_SQL = f"""
WITH {_SIGNED_LOAD_CELL_CTE}
SELECT device_id, boot_id, block, n, mean FROM blocks
"""

TARE_OFFSET_SQL = f"""
WITH {_SIGNED_LOAD_CELL_CTE}
SELECT device_id, boot_id, n, "offset" FROM tare
"""

CALIBRATED_GRAMS_SQL = f"""
WITH {_SIGNED_LOAD_CELL_CTE}
SELECT device_id, boot_id, block, tick, grams FROM grams
"""

HELD_WEIGHT_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}, {_SIGNED_LOAD_CELL_CTE}
SELECT c.device_id, c.boot_id, c.tick, coalesce(g.grams, 0.0) AS weight_1
FROM clean c ASOF LEFT JOIN grams g ON g.boot_id = c.boot_id AND c.tick >= g.tick
"""

LOAD_CELL_QUALITY_SQL = f"""
WITH {_SIGNED_LOAD_CELL_CTE},
jumps AS (
    SELECT *, lag(checked_v) OVER (PARTITION BY boot_id ORDER BY sample_no) AS prev_v FROM signed
)
SELECT boot_id, min(device_id) AS device_id,
       CAST(sum(row_count) AS BIGINT) AS rows,
       CAST(sum(row_count) - sum(variants) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) AS conflicting,
       CAST(count(*) FILTER (WHERE words = 0) AS BIGINT) AS failed,
       CAST(max(sample_no) + 1 - count(*) AS BIGINT) AS missing_samples,
       CAST(count(*) FILTER (WHERE sample_no >= 24 AND abs(checked_v - prev_v) > 1000000) AS BIGINT) AS jumps
FROM jumps
GROUP BY boot_id
"""
