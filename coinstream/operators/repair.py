"""Monotonic repair of cumulative snapshot history.

Counters and weights in snapshots only ever grow while a machine is healthy; a reading below an
earlier one is a reset or a glitch. The dashboard's repair lifts every decrease to the running
maximum, column by column, and values the coins again from the repaired counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstream.operators.cleaning import value_columns
from coinstream.operators.scan import Running, segmented_running

REPAIRED_COLUMNS = ["count_total", "count_1", "count_2", "count_3", "weight_1", "weight_2", "weight_3"]

# Snapshot history is scanned in hourly segments of the collection time; devices without any
# time are scanned in blocks of this many sequence numbers.
SEQ_BLOCK = 1 << 16


def history_segment() -> Column:
    """A segment id that never decreases along (ts, seq) within a device."""
    hour = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(3_600_000_000))
    return F.coalesce(hour, F.floor(F.col("seq") / F.lit(SEQ_BLOCK))).cast("long")


HISTORY_ORDER = ["ts", "seq"]


def repair_monotonic(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each repaired column by its running maximum per device in (ts, seq) order.

    One row out per row in; errors, time, cart fields and keys are unchanged; values are
    recomputed from the repaired counts. The scan is segmented by hour so a single busy device
    is spread over many tasks.
    """
    columns = columns or REPAIRED_COLUMNS
    specs = [Running(f"_rep_{c}", c, "max") for c in columns]
    scanned = segmented_running(snapshots, ["device_id"], history_segment(), HISTORY_ORDER, specs)
    replaced = scanned.select(
        *[F.col(f"_rep_{c}").alias(c) if c in columns else F.col(c) for c in snapshots.columns]
    )
    kept = [c for c in replaced.columns if c not in ("value_1", "value_2", "value_3", "value_total")]
    return replaced.select(*kept, *value_columns())


def _exact(column: str) -> Column:
    """A count as a decimal, in which no difference of two counts overflows; a weight as it is."""
    return F.col(column).cast("decimal(20,0)") if "count_" in column else F.col(column)


def repair_adjustments(snapshots: DataFrame) -> DataFrame:
    """Per device and repaired column: how many rows the repair lifted and the largest lift."""
    specs = [Running(f"_rep_{c}", c, "max") for c in REPAIRED_COLUMNS]
    scanned = segmented_running(snapshots, ["device_id"], history_segment(), HISTORY_ORDER, specs)
    lifts = scanned.select(
        "device_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (_exact(f"_rep_{c}") - _exact(c)).cast("double").alias("lift"),
                    )
                    for c in REPAIRED_COLUMNS
                ]
            )
        ).alias("l"),
    )
    return lifts.groupBy("device_id", F.col("l.column_name").alias("column_name")).agg(
        F.count(F.when(F.col("l.lift") > 0, 1)).alias("rows_lifted"),
        F.coalesce(F.max(F.when(F.col("l.lift") > 0, F.col("l.lift"))), F.lit(0.0)).alias("max_lift"),
    )
