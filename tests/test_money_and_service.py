"""Lifetime collections, weight checks, money audit, unreported coins and cart service on small hand-built rows."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from conftest import data_dir, spark_set
from coinstream import schemas
from coinstream.operators import beams, boxes, chat, loadcell
from coinstream.plans import carts, dashboard, firmware, machine_health
from coinstream.streaming import device_events

START = datetime(2025, 3, 1)
SNAPSHOT = "device_id long, seq long, ts timestamp_ntz, count_1 long, count_2 long, count_3 long, weight_1 double"


def _snapshots(spark, counts, weights=None, device=1, dated=True):
    rows = [(device, i + 1, START + timedelta(minutes=40 * i) if dated else None, c, 0, -3, w)
            for i, (c, w) in enumerate(zip(counts, weights or [0.0] * len(counts)))]
    return spark.createDataFrame(rows, SNAPSHOT)


def test_lifetime_collections_count_on_after_restarts(spark):
    top = 2**63 - 1
    rows = _snapshots(spark, [5, 9, 0, 9, 3, 6])
    rows = rows.union(rows.where("seq = 2")).union(_snapshots(spark, [5, 9, 3], device=2, dated=False)).union(_snapshots(spark, [top, 1, top], device=3))
    got = spark_set(boxes.lifetime_collections(rows).where("box = 1 or device_id = 1"), ["device_id", "box", "coins", "value", "restarts", "hidden"])
    assert got == [(1, 1, 15, 750, 1, 6), (1, 2, 0, 0, 0, 0), (1, 3, 0, 0, 0, 0), (2, 1, 12, 600, 1, 3), (3, 1, None, None, 1, top)]


def test_weight_consistency_flags(spark):
    counts = [10, 11, 12, 14, 14, 14, 14, 2, 3]
    weights = [51.0, 56.1, 70.0, 80.2, 82.7, 85.2, 87.7, 10.0, 15.1]
    got = [(r.coins, r.grams, r.drift, r.flag) for r in loadcell.weight_consistency(_snapshots(spark, counts, weights)).orderBy("seq").collect()]
    assert got == [
        (None, None, 0.0, "first"), (1, 5.1, 0.0, "ok"), (1, 13.9, 0.0, "mismatch"), (2, 10.2, 0.0, "ok"), (0, 2.5, 2.5, "ok"),
        (0, 2.5, 5.0, "ok"), (0, 2.5, 7.5, "drift"), (-12, -77.7, 0.0, "reset"), (1, 5.1, 0.0, "ok")]


def test_money_audit(spark):
    # Made-up answers of the assistant.
    told = [(1, 0, 7, " Assistant ", "Hay $1,500 COP y $1500 COP, $200 COP, $-3 COP, $99 cop, $99999999999999999999 COP"),
            (1, 1, 7, "user", "$5 COP?"), (1, 2, 8, "assistant", "$1,500 COP"), (1, 3, 7, "assistant", None), (1, 4, 7, "assistant", "$50 COP")]
    messages = spark.createDataFrame(told + told[:1], "conv_id long, turn long, device_id long, role string, text string")
    values = spark.createDataFrame([(7, 1500, 0, 0, 1500), (7, None, 0, 0, 1500)], "device_id long, value_1 long, value_2 long, value_3 long, value_total long")
    got = spark_set(chat.money_audit(messages, values), ["conv_id", "turn", "device_id", "amounts", "supported", "unsupported"])
    assert got == [(1, 0, 7, 3, 2, (-3,)), (1, 2, 8, 1, 0, (1500,)), (1, 4, 7, 1, 1, ())]


def test_unreported_coins_are_those_after_the_last_snapshot(spark):
    root = data_dir("odd")
    counts = {}
    for r in firmware.running_counts(spark, root).collect():
        counts[r.boot_id] = max(counts.get(r.boot_id, (-1,)), (r.tick, r.count_1, r.count_2, r.count_3))
    sent = {}
    for r in firmware.snapshot_trigger(spark, root).collect():
        sent[r.boot_id] = max(sent.get(r.boot_id, (-1,)), (r.tick, r.count_1, r.count_2, r.count_3))
    boots = {r.boot_id: (r.device_id, r.boot_ts) for r in firmware._boots(spark, root).collect()}
    expected = []
    for boot, (_, *last) in counts.items():
        tick, *reported = sent.get(boot, (None, 0, 0, 0))
        left = [a - b for a, b in zip(last, reported)]
        lost = boot in boots and any(d == boots[boot][0] and (t, b) > (boots[boot][1], boot) for b, (d, t) in boots.items())
        expected.append((boot, tick, *left, sum(left), left[0] * 50 + left[1] * 200 + left[2] * 1000, lost))
    columns = ["boot_id", "last_report_tick", "coins_1", "coins_2", "coins_3", "coins_total", "value", "lost"]
    assert spark_set(machine_health.unreported_coins(spark, root), columns) == sorted(expected, key=repr)


def test_unreported_coins_scan_the_samples_once(spark, monkeypatch):
    """The result comes from few stored samples, also for boots with rows of two devices and repeated rows."""
    monkeypatch.setattr(beams, "SEGMENT_TICKS", 64)
    root = tempfile.mkdtemp(prefix="coinstream-unreported-")

    def rows(boot, device, ticks):  # made-up levels: a coin in box 1 every ten ticks
        return [(device, boot, t, START, START, int(t % 10 != 5), 1, 1, True, True) for t in ticks]

    samples = rows(7, 1, range(130)) + rows(7, 2, range(130, 300)) + rows(8, 1, range(30)) + rows(8, 1, range(9))
    spark.createDataFrame(samples, schemas.BEAM_SAMPLES).write.parquet(f"{root}/beam_samples.parquet")
    spark.createDataFrame([(7, 1, START, None), (8, 1, START + timedelta(days=1), None)], schemas.BOOTS).write.parquet(f"{root}/boots.parquet")
    result = machine_health.unreported_coins(spark, root)
    columns = ["boot_id", "device_id", "last_report_tick", "coins_1", "coins_total", "value", "lost"]
    assert spark_set(result, columns) == [(7, 2, 295, 0, 0, 0, True), (8, 1, None, 3, 3, 150, False)]
    assert not [file for file in result.inputFiles() if "beam_samples" in file]


def test_cart_service_report_adds_up(spark):
    root = data_dir("sf0.001")
    latency = carts.command_latency(spark, root).collect()
    outcomes = {r.run_id: r.outcome for r in carts.run_outcomes(spark, root).collect()}
    report = {r.device_id: r for r in carts.cart_service_report(spark, root).collect()}
    assert set(report) == {r.device_id for r in latency}
    for device, row in report.items():
        own = [r for r in latency if r.device_id == device]
        runs = [r.run_id for r in own if r.run_id is not None]
        ended = [outcomes[r] for r in runs if r in outcomes]
        assert (row.starts, row.answered, row.unanswered, row.recorded) == (len(own), len(runs), len(own) - len(runs), len(ended))
        assert (row.finished, row.timeouts, row.open) == (
            sum(o in ("lap", "end") for o in ended), ended.count("timeout"), ended.count("open"))


def test_status_report_holds_the_line_of_every_box(spark):
    root = data_dir("odd")
    reports = {r.device_id: r.report for r in dashboard.status_report(spark, root).collect()}
    lines = dashboard.box_status_lines(spark, root).collect()
    assert lines and all(r.line in reports[r.device_id] for r in lines)


def test_streamed_cart_commands_equal_the_replayed_ones(spark):
    root = data_dir("odd")
    columns = ["device_id", "boot_id", "tick", "ts", "payload"]
    assert spark_set(device_events.stream_cart_commands(spark, root), columns) == spark_set(firmware.append_commands(spark, root), columns)
