"""The one-aggregation current state against the step-by-step route through the repaired history.

Latest record, headline figures, the dashboard and the status report read each machine's state
from a single aggregation of the clean table. Here they are rebuilt the long way, from the
ordered repair scan and separate per-query operators joined on device_id, and must agree.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_set
from coinstream.operators import boxes, repair, state
from coinstream.plans import dashboard

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def snapshots(request, spark):
    return dashboard.clean(spark, data_dir(request.param)).cache()


def test_latest_repaired_is_last_row_of_repair_scan(snapshots):
    long_way = state.latest_record(repair.repair_monotonic(snapshots))
    short_way = state.latest_repaired(state.current_state(snapshots))
    assert short_way.columns == long_way.columns
    assert spark_set(short_way, long_way.columns) == spark_set(long_way, long_way.columns)


def test_kpis_equal_on_repaired_and_clean_history(snapshots):
    cols = ["device_id", "records", "count_total", "value_total", "errors"]
    assert spark_set(state.device_kpis(snapshots), cols) == spark_set(
        state.device_kpis(repair.repair_monotonic(snapshots)), cols
    )


def test_dashboard_equals_its_parts(snapshots):
    fixed = repair.repair_monotonic(snapshots)
    last = state.latest_record(fixed)
    long_way = (
        state.coverage(snapshots)
        .join(state.cart_status(last), "device_id")
        .join(state.device_kpis(fixed).drop("records"), "device_id")
        .join(boxes.leading_box(boxes.box_breakdown(last)).select("device_id", "coin_box", "value_box"), "device_id")
        .join(last.select("device_id", "weight_1"), "device_id")
    )
    short_way = dashboard.dashboard_table(snapshots)
    assert spark_set(short_way, short_way.columns) == spark_set(long_way, short_way.columns)


def test_status_report_figures_come_from_the_unrepaired_last_row(spark, snapshots):
    pushes = snapshots.select("device_id").distinct()
    report = dashboard.status_report_table(pushes, snapshots)
    last = state.latest_record(snapshots)
    cols = ["device_id", "count_total", "count_1", "count_2", "count_3", "value_total", "weight_1", "errors"]
    assert spark_set(report.where(F.col("records") > 0), cols) == spark_set(last, cols)
    cover = state.coverage(snapshots)
    cols = ["device_id", "records", "first_ts", "last_ts"]
    assert spark_set(report, cols) == spark_set(cover, cols)


def test_daily_collections_equal_on_repaired_and_clean_history(snapshots):
    """Daily end figures are those of each day's last repaired row, whichever history goes in."""
    from pyspark.sql import Window

    from coinstream.operators import history

    fixed = repair.repair_monotonic(snapshots).where(F.col("ts").isNotNull())
    last = F.struct("ts", "seq")
    days = fixed.groupBy("device_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max_by("count_total", last).alias("end_count"),
        F.max_by("value_total", last).alias("end_value"),
    )
    w = Window.partitionBy("device_id").orderBy("day")
    long_way = days.select(
        "*",
        F.greatest(F.col("end_count") - F.coalesce(F.lag("end_count").over(w), F.lit(0)), F.lit(0)).alias("coins"),
        F.greatest(F.col("end_value") - F.coalesce(F.lag("end_value").over(w), F.lit(0)), F.lit(0)).alias("value"),
    )
    short_way = history.daily_collections(snapshots)
    assert spark_set(short_way, short_way.columns) == spark_set(long_way, short_way.columns)
