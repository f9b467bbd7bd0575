"""The Spark jobs against the brute-force model, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

import model
from conftest import as_set, data_dir, spark_set
from coinstream.plans import carts, dashboard, firmware

DATASETS = ["sf0.001", "odd"]

SNAPSHOT_COLUMNS = [
    "device_id", "seq", "push_id", "position", "ts", "count_total", "count_1", "count_2", "count_3",
    "weight_1", "weight_2", "weight_3", "errors", "cart_position", "cart_moving",
    "value_1", "value_2", "value_3", "value_total",
]


@pytest.mark.parametrize("dataset", DATASETS)
def test_clean_snapshots(spark, dataset):
    root = data_dir(dataset)
    assert spark_set(dashboard.clean(spark, root), SNAPSHOT_COLUMNS) == as_set(model.clean_snapshots(root), SNAPSHOT_COLUMNS)


@pytest.mark.parametrize("dataset", DATASETS)
def test_repair_and_kpis(spark, dataset):
    root = data_dir(dataset)
    assert spark_set(dashboard.repair_monotonic(spark, root), SNAPSHOT_COLUMNS) == as_set(model.repaired(root), SNAPSHOT_COLUMNS)
    cols = ["device_id", "records", "count_total", "value_total", "errors"]
    assert spark_set(dashboard.device_kpis(spark, root), cols) == as_set(model.device_kpis(root), cols)
    assert spark_set(dashboard.latest_record(spark, root), SNAPSHOT_COLUMNS) == as_set(model.latest_record(root), SNAPSHOT_COLUMNS)
    cols = ["device_id", "records", "first_ts", "last_ts"]
    assert spark_set(dashboard.coverage(spark, root), cols) == as_set(model.coverage(root), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_clean_samples_edges_and_counts(spark, dataset):
    root = data_dir(dataset)
    cols = ["device_id", "boot_id", "tick", "sample_ts", "ir_1", "ir_2", "ir_3", "send_ok", "link_up"]
    assert spark_set(firmware.read_samples(spark, root), cols) == as_set(model.clean_samples(root), cols)
    edges, counts = model.edges_and_counts(root)
    cols = ["device_id", "boot_id", "tick", "box", "direction", "sample_ts"]
    assert spark_set(firmware.detect_edges(spark, root), cols) == as_set(edges, cols)
    cols = ["device_id", "boot_id", "tick", "count_1", "count_2", "count_3", "count_total"]
    assert spark_set(firmware.running_counts(spark, root), cols) == as_set(counts, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_triggers(spark, dataset):
    root = data_dir(dataset)
    snaps, dispatches = model.triggers(root)
    cols = ["device_id", "boot_id", "tick", "count_total", "count_1", "count_2", "count_3"]
    assert spark_set(firmware.snapshot_trigger(spark, root), cols) == as_set(snaps, cols)
    cols = ["device_id", "boot_id", "tick", "box", "count"]
    assert spark_set(firmware.dispatch_trigger(spark, root), cols) == as_set(dispatches, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_weights(spark, dataset):
    root = data_dir(dataset)
    cols = ["device_id", "boot_id", "block", "tick", "grams"]
    assert spark_set(firmware.calibrate_weight(spark, root), cols) == as_set(model.weights(root), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_commands(spark, dataset):
    root = data_dir(dataset)
    cols = ["device_id", "seq", "ts", "command", "kind", "track"]
    assert spark_set(carts.classify_commands(spark, root), cols) == as_set(model.classify_commands(root), cols)
    cols = ["device_id", "seq", "kind", "reply", "status_state", "active_after"]
    assert spark_set(carts.command_replies(spark, root), cols) == as_set(model.command_replies(root), cols)
    cols = ["device_id", "start_seq", "track", "start_ts", "end_seq", "end_ts", "end_reason"]
    assert spark_set(carts.command_sessions(spark, root), cols) == as_set(model.command_sessions(root), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_trajectories(spark, dataset):
    root = data_dir(dataset)
    progress, stalls, outcomes = model.trajectories(root)
    cols = ["run_id", "step", "target_in", "dist", "target_out"]
    assert spark_set(carts.waypoint_progress(spark, root), cols) == as_set(progress, cols)
    cols = ["run_id", "step", "heading_error"]
    assert spark_set(carts.tracking_error(spark, root), cols) == as_set(progress, cols)
    cols = ["run_id", "step", "x", "y"]
    assert spark_set(carts.detect_stalls(spark, root), cols) == as_set(stalls, cols)
    cols = ["run_id", "track_id", "outcome", "step", "elapsed_s"]
    assert spark_set(carts.run_outcomes(spark, root), cols) == as_set(outcomes, cols)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("segment_ticks", [7, 64, 1000])
def test_triggers_on_short_segments(spark, dataset, segment_ticks):
    """Cutting boots into short segments exercises the carry of marks across segment borders."""
    from coinstream.operators import beams, triggers
    from coinstream.sources.tables import read_table

    root = data_dir(dataset)
    snaps, dispatches = model.triggers(root)
    events = triggers.trigger_events(beams.sample_scan(read_table(spark, root, "beam_samples")), segment_ticks)
    cols = ["device_id", "boot_id", "tick", "count_total", "count_1", "count_2", "count_3"]
    assert spark_set(triggers.snapshot_trigger(events), cols) == as_set(snaps, cols)
    cols = ["device_id", "boot_id", "tick", "box", "count"]
    assert spark_set(triggers.dispatch_trigger(events), cols) == as_set(dispatches, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_sample_scan_on_short_segments(spark, dataset, monkeypatch):
    """Levels and counts carried across many segment borders equal one pass over each boot."""
    from coinstream.operators import beams

    monkeypatch.setattr(beams, "SEGMENT_TICKS", 16)
    root = data_dir(dataset)
    edges, counts = model.edges_and_counts(root)
    cols = ["device_id", "boot_id", "tick", "box", "direction", "sample_ts"]
    assert spark_set(firmware.detect_edges(spark, root), cols) == as_set(edges, cols)
    cols = ["device_id", "boot_id", "tick", "count_1", "count_2", "count_3", "count_total"]
    assert spark_set(firmware.running_counts(spark, root), cols) == as_set(counts, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_few_samples_suffice_for_blockages(spark, dataset, monkeypatch):
    """Samples around level changes equal those of the whole scan and stand for all others of their device."""
    from pyspark.sql import functions as F

    from coinstream.operators import beams
    from coinstream.plans import machine_health
    from coinstream.sources.tables import read_table

    monkeypatch.setattr(beams, "SEGMENT_TICKS", 512)
    raw = read_table(spark, data_dir(dataset), "beam_samples")
    full = beams.sample_scan(raw)
    selected = beams.selected_scan(raw, machine_health.level_changes)
    assert selected.count() < full.count() / 2
    assert selected.select(*full.columns).exceptAll(full).isEmpty()
    per_device = lambda rows, n: spark_set(rows.groupBy("boot_id", "device_id").agg(n.alias("n")), ["boot_id", "device_id", "n"])
    assert per_device(selected, F.sum("samples")) == per_device(full, F.count("*"))
    cols = ["boot_id", "box", "start_tick", "device_id", "end_tick", "ticks", "start_ts", "end_ts", "other_coins", "cleared"]
    whole = machine_health.blockage_table(full.withColumn("samples", F.lit(1)))
    assert spark_set(machine_health.blockage_table(selected), cols) == spark_set(whole, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_quarantine_of_ingest(spark, dataset):
    """Pushes that yield no record go to the quarantine with the kind of their body."""
    from coinstream.sources.tables import read_table

    root = data_dir(dataset)
    ingested = dashboard.snapshot_ingest(spark, root)
    assert ingested.count() == len(model.clean_snapshots(root))
    written = dashboard.work_path(spark, "snapshots", dashboard.input_tag(root), "quarantine")
    cols = ["device_id", "push_id", "kind", "reason"]
    expected = as_set(model.quarantine(root), cols)
    assert spark_set(spark.read.parquet(written), cols) == expected
    assert spark_set(dashboard.quarantined_pushes(read_table(spark, root, "snapshot_pushes")), cols) == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_device_activity(spark, dataset):
    from coinstream.plans import monitoring

    root = data_dir(dataset)
    cols = ["device_id", "day", "samples", "coins", "snapshots", "dispatches", "pushes"]
    assert spark_set(monitoring.device_activity(spark, root), cols) == as_set(model.device_activity(root), cols)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("cut", [5, 500, 3000])
def test_scan_and_triggers_resume_from_a_boot_state(spark, dataset, cut):
    """Resuming every boot after tick ``cut`` from its state there gives the rest of the full run."""
    from pyspark.sql import functions as F

    from coinstream.operators import beams, triggers
    from coinstream.sources.tables import read_table

    root = data_dir(dataset)
    raw = read_table(spark, root, "beam_samples")
    full = beams.sample_scan(raw)
    events = triggers.trigger_events(full)
    before = full.where(F.col("tick") <= cut)
    at_cut = before.groupBy("boot_id").agg(F.max_by(F.struct(*full.columns), "tick").alias("r")).select("r.*")
    start = at_cut.select("device_id", "boot_id", "tick", "ir_1", "ir_2", "ir_3", "count_1", "count_2", "count_3")
    fired = events.where(F.col("tick") <= F.lit(cut))
    snap = fired.where(F.col("kind") == "snapshot").groupBy("boot_id").agg(F.max_by("count_total", "tick").alias("snapshot_mark"))
    disp = fired.where(F.col("kind") == "dispatch").groupBy("boot_id").agg(
        *[F.max_by(F.when(F.col("box") == k, F.col("count")), F.when(F.col("box") == k, F.col("tick"))).alias(f"m{k}")
          for k in (1, 2, 3)]
    )
    marks = start.select("boot_id").join(snap, "boot_id", "left").join(disp, "boot_id", "left").select(
        "boot_id",
        F.coalesce("snapshot_mark", F.lit(0)).cast("long").alias("snapshot_mark"),
        F.array(*[F.coalesce(f"m{k}", F.lit(0)).cast("long") for k in (1, 2, 3)]).alias("dispatch_marks"),
    )
    tail = raw.join(start.select("boot_id", F.col("tick").alias("_cut")), "boot_id", "left").where(
        F.col("_cut").isNull() | (F.col("tick") > F.col("_cut"))
    ).drop("_cut")
    resumed = beams.sample_scan(tail, start)
    cols = ["device_id", "boot_id", "tick", "count_1", "count_2", "count_3", "count_total", "prev_1", "prev_2", "prev_3"]
    assert spark_set(resumed, cols) == spark_set(full.where(F.col("tick") > cut), cols)
    cols = ["boot_id", "tick", "kind", "box", "count", "count_total"]
    assert spark_set(triggers.trigger_events(resumed, start=marks), cols) == spark_set(events.where(F.col("tick") > cut), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_site_value_rollup(spark, dataset):
    root = data_dir(dataset)
    cols = ["level", "city", "site", "devices", "value_total", "count_total"]
    assert spark_set(dashboard.site_value_rollup(spark, root), cols) == as_set(model.site_value_rollup(root), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_repair_adjustments_and_numbering(spark, dataset):
    root = data_dir(dataset)
    cols = ["device_id", "column_name", "rows_lifted", "max_lift"]
    assert spark_set(dashboard.repair_adjustments(spark, root), cols) == as_set(model.repair_adjustments(root), cols)
    cols = ["device_id", "seq", "ts", "pos"]
    assert spark_set(dashboard.chronological(spark, root), cols) == as_set(model.numbered(root, False), cols)
    cols = ["device_id", "seq", "ts", "pos", "value_total"]
    assert spark_set(dashboard.newest_first(spark, root), cols) == as_set(model.numbered(root, True), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_box_views(spark, dataset):
    root = data_dir(dataset)
    boxes, leaders = model.box_views(root)
    cols = ["device_id", "box", "coins", "value", "face_value", "name", "label"]
    assert spark_set(dashboard.with_denomination(spark, root), cols) == as_set(boxes, cols)
    cols = ["device_id", "box", "coin_share", "value_share", "total_value"]
    assert spark_set(dashboard.box_shares(spark, root), cols) == as_set(boxes, cols)
    cols = ["device_id", "coin_box", "max_coins", "value_box", "max_value"]
    assert spark_set(dashboard.leading_box(spark, root), cols) == as_set(leaders, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_history_series_and_daily_collections(spark, dataset):
    root = data_dir(dataset)
    cols = ["device_id", "seq", "ts", "metric", "value"]
    assert spark_set(dashboard.history_series(spark, root), cols) == as_set(model.history_series(root), cols)
    cols = ["device_id", "day", "records", "end_count", "end_value", "coins", "value"]
    assert spark_set(dashboard.daily_collections(spark, root), cols) == as_set(model.daily_collections(root), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_display_text(spark, dataset):
    root = data_dir(dataset)
    measures, times = model.display_text(root)
    cols = ["device_id", "value_text", "count_text_total", "count_text_1", "count_text_2", "count_text_3", "weight_text"]
    assert spark_set(dashboard.format_measures(spark, root), cols) == as_set(measures, cols)
    cols = ["device_id", "seq", "wire_ts", "report_ts"]
    assert spark_set(dashboard.format_times(spark, root), cols) == as_set(times, cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_snapshot_quality_report(spark, dataset):
    root = data_dir(dataset)
    cols = ["device_id", "push_rows", "pushes", "empty_pushes", "records", "coerced_cells", "undated", "alt_spelling"]
    assert spark_set(dashboard.snapshot_quality_report(spark, root), cols) == as_set(model.snapshot_quality(root), cols)


@pytest.mark.parametrize("dataset", DATASETS)
def test_question_context(spark, dataset):
    from coinstream.plans import assistant

    root = data_dir(dataset)
    prompts = assistant.question_context(spark, root)
    cols = ["conv_id", "turn", "device_id", "question", "records", "value_total"]
    assert spark_set(prompts, cols) == as_set(model.question_rows(root), cols)
    for row in prompts.select("question", "prompt").collect():
        assert row["question"] in row["prompt"]
        assert all(face in row["prompt"] for face in ("50", "200", "1000"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_coin_gap_quantiles_within_rank_tolerance(spark, dataset):
    import math

    root = data_dir(dataset)
    gaps = model.coin_gaps(root)
    rows = {r["box"]: r for r in firmware.coin_gap_quantiles(spark, root).collect()}
    assert sorted(rows) == [1, 2, 3]
    for box, values in gaps.items():
        n = len(values)
        assert rows[box]["gaps"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            got = rows[box][name]
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_active_devices(spark, dataset):
    from collections import defaultdict

    root = data_dir(dataset)
    edges, _ = model.edges_and_counts(root)
    coins, machines = defaultdict(int), defaultdict(set)
    for e in edges:
        if e["direction"] == "fall":
            day = e["sample_ts"].date()
            coins[day] += 1
            machines[day].add(e["device_id"])
    rows = {r["day"]: r for r in firmware.approx_active_devices(spark, root).collect()}
    assert sorted(rows) == sorted(coins)
    for day, n in coins.items():
        assert rows[day]["coins"] == n
        exact = len(machines[day])
        assert rows[day]["active_devices"] >= 1
        assert abs(rows[day]["active_devices"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("segment", [1, 7, 1024])
def test_lowpass(spark, dataset, segment):
    """The filter equals a step-by-step one, also when boots are cut into short segments."""
    from coinstream.operators import loadcell
    from coinstream.sources.tables import read_table

    root = data_dir(dataset)
    signed = loadcell.signed_samples(read_table(spark, root, "load_cell_samples"))
    got = {(r["boot_id"], r["sample_no"]): r["filtered"] for r in loadcell.lowpass(signed, segment=segment).collect()}
    expected = {(r["boot_id"], r["sample_no"]): r["filtered"] for r in model.lowpass(root)}
    assert got == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("dataset", DATASETS)
def test_track_outcome_summary(spark, dataset):
    from collections import defaultdict

    root = data_dir(dataset)
    _, _, outcomes = model.trajectories(root)
    per_track = defaultdict(lambda: {"runs": 0, "laps": 0, "ends": 0, "timeouts": 0, "opens": 0, "_done": []})
    plural = {"lap": "laps", "end": "ends", "timeout": "timeouts", "open": "opens"}
    for o in outcomes:
        t = per_track[o["track_id"]]
        t["runs"] += 1
        t[plural[o["outcome"]]] += 1
        if o["outcome"] in ("lap", "end"):
            t["_done"].append(o["elapsed_s"])
    expected = [
        {"track_id": track, **{k: v for k, v in t.items() if k != "_done"},
         "mean_elapsed": sum(t["_done"]) / len(t["_done"]) if t["_done"] else None}
        for track, t in per_track.items()
    ]
    cols = ["track_id", "runs", "laps", "ends", "timeouts", "opens", "mean_elapsed"]
    assert spark_set(carts.track_outcome_summary(spark, root), cols) == as_set(expected, cols)
