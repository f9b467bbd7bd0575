"""Views of each machine's snapshot history: ordered listings, plotted series and daily gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstream.functions.text import count_text, money_text, two_decimals_text
from coinstream.functions.timefmt import report_time, wire_time
from coinstream.operators.cleaning import value_columns
from coinstream.operators.scan import number_rows

# The ten series the dashboard plots per machine, in display order.
HISTORY_METRICS = [
    "count_1",
    "count_2",
    "count_3",
    "value_1",
    "value_2",
    "value_3",
    "value_total",
    "weight_1",
    "weight_2",
    "weight_3",
]


def chronological(snapshots: DataFrame) -> DataFrame:
    """Each device's rows numbered from 1 in ascending (ts, seq)."""
    numbered = number_rows(snapshots.select("device_id", "seq", "ts"), ["device_id"], [F.col("ts"), F.col("seq")], "pos")
    return numbered.select("device_id", "seq", "ts", "pos")


def newest_first(repaired: DataFrame) -> DataFrame:
    """Each device's repaired rows numbered from 1 newest first (undated last), with the value."""
    numbered = number_rows(
        repaired.select("device_id", "seq", "ts", "value_total"),
        ["device_id"],
        [F.col("ts").desc_nulls_last(), F.col("seq").desc()],
        "pos",
    )
    return numbered.select("device_id", "seq", "ts", "pos", "value_total")


def history_series(repaired: DataFrame) -> DataFrame:
    """Long format: ten rows (one per plotted metric) per dated repaired row."""
    dated = repaired.where(F.col("ts").isNotNull()).select(
        "device_id", "seq", "ts", *[F.col(m).cast("double").alias(m) for m in HISTORY_METRICS]
    )
    return dated.unpivot(["device_id", "seq", "ts"], HISTORY_METRICS, "metric", "value")


def daily_collections(snapshots: DataFrame) -> DataFrame:
    """Coins and money gained per device and calendar day, from the repaired cumulative history.

    A day's end figures are the repaired count_total and value_total of its last row by
    (ts, seq). A running maximum at a day's last row is the maximum over that day and every
    earlier day, so the end figures are running maxima of per-day maxima: one aggregation of the
    rows (repaired or not) by device and day, then a window over the small per-day table.
    Gains subtract the previous day with rows.
    """
    dated = snapshots.where(F.col("ts").isNotNull())
    days = dated.groupBy("device_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("count_total").alias("_day_total"),
        *[F.max(f"count_{box}").alias(f"_day_{box}") for box in (1, 2, 3)],
    )
    w = Window.partitionBy("device_id").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    ends = days.select(
        "device_id",
        "day",
        "records",
        F.max("_day_total").over(upto).alias("end_count"),
        *[F.max(f"_day_{box}").over(upto).alias(f"count_{box}") for box in (1, 2, 3)],
    ).select("device_id", "day", "records", "end_count", value_columns()[-1].alias("end_value"))
    prev_count = F.coalesce(F.lag("end_count").over(w), F.lit(0))
    prev_value = F.coalesce(F.lag("end_value").over(w), F.lit(0))
    return ends.select(
        "device_id",
        "day",
        "records",
        "end_count",
        "end_value",
        F.greatest(F.col("end_count") - prev_count, F.lit(0)).cast("long").alias("coins"),
        F.greatest(F.col("end_value") - prev_value, F.lit(0)).cast("long").alias("value"),
    )


def format_times(snapshots: DataFrame) -> DataFrame:
    """Wire form ('YYYY-MM-DD HH:MM:SS') and report form ('YYYY-MM-DD HH:MM' or 'N/A') of each time."""
    return snapshots.select("device_id", "seq", wire_time(F.col("ts")).alias("wire_ts"), report_time(F.col("ts")).alias("report_ts"))


def format_measures(latest: DataFrame) -> DataFrame:
    """Display text of each device's current money, counts and weight."""
    return latest.select(
        "device_id",
        money_text(F.col("value_total")).alias("value_text"),
        count_text(F.col("count_total")).alias("count_text_total"),
        count_text(F.col("count_1")).alias("count_text_1"),
        count_text(F.col("count_2")).alias("count_text_2"),
        count_text(F.col("count_3")).alias("count_text_3"),
        two_decimals_text(F.col("weight_1")).alias("weight_text"),
    )
