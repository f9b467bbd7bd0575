"""Current state of each machine: coverage, latest record, headline figures and cart status.

All of these are plain aggregations grouped by device, so Spark combines them map-side before
the shuffle: a device with a third of all snapshots still sends one partial row per task.
The latest record is ``max_by`` over (ts, seq) rather than a window, for the same reason.

The repaired history's last row needs no ordered scan either: a running maximum taken up to a
device's last row is the maximum over all of its rows. So the latest repaired record, the
headline figures and the dashboard all come from one aggregation of the unrepaired rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstream.operators.cleaning import FACE_VALUES, value_columns, with_values
from coinstream.operators.repair import REPAIRED_COLUMNS


def _latest_key() -> Column:
    # Null times sort lowest, so a device with no dated rows falls back to its greatest seq.
    return F.struct(F.col("ts").isNotNull().alias("dated"), F.col("ts"), F.col("seq"))


def latest_record(snapshots: DataFrame) -> DataFrame:
    """Each device's row with the greatest (ts, seq), with all its columns."""
    others = [c for c in snapshots.columns if c != "device_id"]
    latest = snapshots.groupBy("device_id").agg(F.max_by(F.struct(*others), _latest_key()).alias("r"))
    return latest.select("device_id", *[F.col(f"r.{c}").alias(c) for c in others])


def latest_unrepaired(state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each device's last row as is, from :func:`current_state`, plus the ``keep`` columns."""
    others = state.schema["last"].dataType.fieldNames()
    return state.select("device_id", *keep, *[F.col(f"last.{c}").alias(c) for c in others])


def current_state(snapshots: DataFrame) -> DataFrame:
    """Per device in one aggregation: coverage, the last row as is, and each repaired column's maximum.

    Columns: device_id, records, first_ts, last_ts, last (struct of the last row's other
    columns, unrepaired) and max_<column> for every repaired column.
    """
    others = [c for c in snapshots.columns if c != "device_id"]
    return snapshots.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by(F.struct(*others), _latest_key()).alias("last"),
        *[F.max(c).alias(f"max_{c}") for c in REPAIRED_COLUMNS],
    )


def latest_repaired(state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The last row of each device's repaired history, from :func:`current_state`.

    Repaired columns are the device maxima, values are recomputed from them, and every other
    column is the last row's own; the columns are those of the snapshot table, plus the
    columns of ``state`` named in ``keep``.
    """
    others = state.schema["last"].dataType.fieldNames()
    picked = state.select(
        "device_id",
        *keep,
        *[
            (F.col(f"max_{c}") if c in REPAIRED_COLUMNS else F.col(f"last.{c}")).alias(c)
            for c in others
        ],
    )
    kept = [c for c in picked.columns if c not in ("value_1", "value_2", "value_3", "value_total")]
    return picked.select(*kept, *value_columns())


def state_of_records(typed: DataFrame) -> DataFrame:
    """The same as :func:`current_state` of the clean table, straight from typed records, which may repeat.

    Records need no number for it: within a device, numbers follow push_id and position. Dated and
    undated records are summed up apart; the undated ones count only for a device that never sends a time.
    """
    records = with_values(typed.dropDuplicates(["push_id", "position"]))
    others = [c for c in records.columns if c not in ("device_id", "has_time_key")]
    apart = records.groupBy("device_id", F.col("ts").isNotNull().alias("dated")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by(F.struct(*others), F.struct("ts", "push_id", "position")).alias("last"),
        *[F.max(c).alias(f"max_{c}") for c in REPAIRED_COLUMNS],
        F.bool_or("has_time_key").alias("sends_time"),
    )
    chosen = apart.groupBy("device_id").agg(F.max_by(F.struct(*apart.columns[1:]), "dated").alias("of"))
    return chosen.where("of.dated or not of.sends_time").select("device_id", "of.*").drop("dated", "sends_time")


def coverage(snapshots: DataFrame) -> DataFrame:
    """Record count and first and last collection time per device."""
    return snapshots.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def device_kpis(snapshots: DataFrame) -> DataFrame:
    """Money held, coins counted, records and the latest error count per device, after repair.

    The last running maximum is the plain maximum, so the figures need no window and the input
    may be the repaired or the unrepaired history: count_total is the maximum, value_total
    values the box maxima and errors (never repaired) is the last row's.
    """
    agg = snapshots.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("count_total").alias("count_total"),
        F.max("count_1").alias("_c1"),
        F.max("count_2").alias("_c2"),
        F.max("count_3").alias("_c3"),
        F.max_by("errors", _latest_key()).alias("errors"),
    )
    value = F.try_add(
        F.try_add(
            F.try_multiply(F.col("_c1"), F.lit(FACE_VALUES[1]).cast("long")),
            F.try_multiply(F.col("_c2"), F.lit(FACE_VALUES[2]).cast("long")),
        ),
        F.try_multiply(F.col("_c3"), F.lit(FACE_VALUES[3]).cast("long")),
    )
    return agg.select("device_id", "records", "count_total", value.alias("value_total"), "errors")


def cart_state(moving: Column) -> Column:
    return F.when(moving, F.lit("moving")).otherwise(F.lit("stopped"))


def cart_position_text(position: Column) -> Column:
    return F.coalesce(position.cast("string"), F.lit("unknown"))


def cart_status(latest: DataFrame) -> DataFrame:
    """Moving or stopped, and the position as text ('unknown' when missing), per device."""
    return latest.select(
        "device_id",
        cart_state(F.col("cart_moving")).alias("state"),
        cart_position_text(F.col("cart_position")).alias("position"),
    )
