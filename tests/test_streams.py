"""Streaming jobs against their batch counterparts, over several micro-batches and a restart.

Each streamed table is cut, in file (arrival) order, into four part files. The stream first
sees two of them, stops, then the other two are added and the stream resumes from its
checkpoint. Once everything is consumed, its output must equal the batch job on the whole table,
with nothing lost and nothing counted twice.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_set
from coinstream import schemas
from coinstream.operators import beams, loadcell
from coinstream.plans import carts, dashboard, firmware
from coinstream.streaming import arrivals, commands, device_events, snapshots

PARTS = 4


def _staged_root(source: str, streamed: str) -> tuple[str, list]:
    """A fresh table folder: every table but ``streamed`` as is, ``streamed`` as an empty folder.

    Returns the folder and the four slices of the streamed table, to be added as part files.
    """
    root = tempfile.mkdtemp(prefix="coinstream-stream-")
    for file in os.listdir(source):
        if file.endswith(".parquet") and file != f"{streamed}.parquet":
            os.symlink(os.path.join(source, file), os.path.join(root, file))
    os.mkdir(os.path.join(root, f"{streamed}.parquet"))
    table = pq.read_table(os.path.join(source, f"{streamed}.parquet"))
    step = -(-table.num_rows // PARTS)
    return root, [table.slice(i * step, step) for i in range(PARTS)]


def _add_parts(root: str, streamed: str, slices: list, first: int, last: int) -> None:
    for i in range(first, last):
        pq.write_table(slices[i], os.path.join(root, f"{streamed}.parquet", f"part-{i:05d}.parquet"))


def _run_in_two_legs(spark, source: str, streamed: str, job, **options):
    """Run ``job`` over the first half of the parts, then again after the rest arrives."""
    root, slices = _staged_root(source, streamed)
    _add_parts(root, streamed, slices, 0, PARTS // 2)
    job(spark, root, max_files_per_trigger=1, **options)
    _add_parts(root, streamed, slices, PARTS // 2, PARTS)
    return job(spark, root, max_files_per_trigger=1, **options), root


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stream_kpis_equal_device_kpis(spark, dataset):
    source = data_dir(dataset)
    result, _ = _run_in_two_legs(spark, source, "snapshot_pushes", snapshots.stream_kpis)
    cols = ["device_id", "records", "count_total", "value_total", "errors"]
    assert spark_set(result, cols) == spark_set(dashboard.device_kpis(spark, source), cols)


@pytest.mark.parametrize("dataset", ["odd"])
def test_snapshot_ingest_stream_equals_dated_clean_rows(spark, dataset):
    source = data_dir(dataset)
    result, _ = _run_in_two_legs(spark, source, "snapshot_pushes", snapshots.snapshot_ingest_stream)
    cols = [c for c in dashboard.clean(spark, source).columns if c != "seq"]
    expected = dashboard.clean(spark, source).where(F.col("ts").isNotNull())
    assert result.count() == expected.count()
    assert spark_set(result, cols) == spark_set(expected, cols)


@pytest.mark.parametrize("dataset", ["odd"])
def test_stream_command_replies_equal_batch(spark, dataset):
    source = data_dir(dataset)
    result, _ = _run_in_two_legs(spark, source, "cart_commands", commands.stream_command_replies)
    cols = ["device_id", "seq", "kind", "reply", "status_state", "active_after"]
    expected = carts.command_replies(spark, source)
    assert result.count() == expected.count()
    assert spark_set(result, cols) == spark_set(expected, cols)


@pytest.mark.parametrize("dataset", ["odd"])
def test_stream_hourly_arrivals_equal_batch(spark, dataset):
    source = data_dir(dataset)
    result, _ = _run_in_two_legs(spark, source, "beam_samples", arrivals.stream_hourly_coin_arrivals)
    cols = ["device_id", "hour", "coins_1", "coins_2", "coins_3", "coins_total", "value"]
    assert spark_set(result, cols) == spark_set(firmware.hourly_coin_arrivals(spark, source), cols)


@pytest.mark.parametrize("dataset,settle_after_s", [("sf0.001", device_events.SETTLE_AFTER_S), ("odd", device_events.SETTLE_AFTER_S), ("odd", 30)])
def test_stream_device_events_equal_replay(spark, dataset, settle_after_s):
    """Whatever the lateness of samples, the sinks end up with the full replay, also when most samples are archived early."""
    source = data_dir(dataset)
    result, root = _run_in_two_legs(spark, source, "beam_samples", device_events.stream_device_events, settle_after_s=settle_after_s)
    expected = firmware.assemble_snapshots(spark, source)
    assert result.count() == expected.count()
    assert spark_set(result, result.columns) == spark_set(expected, result.columns)
    dispatches = firmware.dispatch_trigger(spark, source)
    sunk = device_events.read_sink(spark, root, "dispatches")
    assert spark_set(sunk, dispatches.columns) == spark_set(dispatches, dispatches.columns)
    commands = device_events.read_sink(spark, root, "commands")
    expected = firmware.append_commands(spark, source)
    assert spark_set(commands, ["device_id", "payload"]) == spark_set(expected, ["device_id", "payload"])


def _small_log(spark, samples, load_cell=()) -> str:
    """A table folder with made-up samples of one boot, in one file for each list of beam samples."""
    root = tempfile.mkdtemp(prefix="coinstream-stream-")
    for rows in samples:
        spark.createDataFrame(rows, schemas.BEAM_SAMPLES).coalesce(1).write.mode("append").parquet(f"{root}/beam_samples.parquet")
    spark.createDataFrame(list(load_cell), schemas.LOAD_CELL_SAMPLES).write.parquet(f"{root}/load_cell_samples.parquet")
    spark.createDataFrame([(7, 1, datetime(2025, 3, 1), None)], schemas.BOOTS).write.parquet(f"{root}/boots.parquet")
    return root


def _sample(tick, boot=7, device=1, level=None):
    at = datetime(2025, 3, 1) + timedelta(seconds=tick)  # a coin in box 1 every ten ticks
    return (device, boot, tick, at, at, int(tick % 10 != 5) if level is None else level, 1, 1, True, True)


def test_hourly_arrivals_look_for_coins_once_in_a_batch(spark, monkeypatch):
    """Also with repeated and unlabelled samples: those without a boot count for no machine."""
    seen, scan = spark.sparkContext.accumulator(0), beams.sample_scan

    def note(tick):
        seen.add(1)
        return True

    noted = F.udf(note, "boolean").asNondeterministic()
    monkeypatch.setattr(beams, "sample_scan", lambda raw: scan(raw).where(noted("tick")))
    rows = [_sample(t) for t in range(100)]
    root = _small_log(spark, [rows + rows[:20] + [_sample(t, boot=None) for t in range(10)] + [_sample(100, device=2, level=0)]])
    result = arrivals.stream_hourly_coin_arrivals(spark, root)
    assert spark_set(result, ["device_id", "coins_1", "coins_total", "value"]) == [(1, 10, 10, 500), (2, 1, 1, 50)]
    assert seen.value == 101


def test_batches_share_the_weights(spark, monkeypatch):
    """The load-cell log is read once, not in every batch, and a boot without tare samples weighs nothing."""
    read, hold = [], loadcell.hold_weight
    monkeypatch.setattr(loadcell, "hold_weight", lambda ticks, weights: read.append(weights.inputFiles()) or hold(ticks, weights))
    for first, grams in ((0, 10.0), (24, 0.0)):
        cell = [(1, 7, n, 1000 if n < 24 else 1000 + 9920) for n in range(first, 60)]
        root = _small_log(spark, [[_sample(t) for t in range(0, 60)], [_sample(t) for t in range(60, 120)]], cell)
        result = device_events.stream_device_events(spark, root, max_files_per_trigger=1)
        assert spark_set(result, ["tick", "count_total", "weight_1"]) == [(45, 5, grams), (95, 10, grams)]
    assert len(read) == 4 and not [f for files in read for f in files if "load_cell_samples" in f]


def test_samples_are_stored_once(spark):
    """A late sample makes its boot start over; the samples read again for that are not stored again."""
    root = tempfile.mkdtemp(prefix="coinstream-stream-")
    begin = datetime(2025, 3, 1)

    def samples(ticks, received):  # made-up levels: a coin in box 1 every ten ticks
        rows = [(1, 7, t, begin + timedelta(seconds=t), begin + timedelta(seconds=received), int(t % 10 != 5), 1, 1, True, True) for t in ticks]
        spark.createDataFrame(rows, schemas.BEAM_SAMPLES).write.mode("append").parquet(f"{root}/beam_samples.parquet")

    spark.createDataFrame([], schemas.LOAD_CELL_SAMPLES).write.parquet(f"{root}/load_cell_samples.parquet")
    spark.createDataFrame([(7, 1, begin, None)], schemas.BOOTS).write.parquet(f"{root}/boots.parquet")
    for ticks, received in ((range(0, 100), 100), (range(100, 200), 200), ([t for t in range(200, 300) if t != 205], 300), ([205], 310)):
        samples(ticks, received)
        result = device_events.stream_device_events(spark, root, settle_after_s=30)
    assert [(r.tick, r.count_total) for r in result.orderBy("tick").collect()] == [(t, (t + 5) // 10) for t in range(45, 300, 50)]
    kept = device_events.read_sink(spark, root, "recent_samples").select("tick").union(device_events.read_sink(spark, root, "archived_samples").select("tick"))
    assert sorted(r.tick for r in kept.collect()) == list(range(300))
