"""Audits and per-leg figures against brute force over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import model
import pytest
from conftest import as_set, data_dir, spark_set
from coinstream import schemas
from coinstream.operators import commands
from coinstream.plans import audits, carts, firmware

DATASETS = ["sf0.001", "odd"]


def test_fused_commands_are_taken_apart(spark):
    # Made-up payloads.
    payloads = ["start_track_1STATUS", "START_TRACK_2STOP_SIMULATION", "START_TRACK_1X", " status \tSTART_TRACK_3START_TRACK_1 status ", "STATUS", None]
    log = spark.createDataFrame([(1, i, datetime(2025, 3, 1), p) for i, p in enumerate(payloads)], schemas.CART_COMMANDS)
    got = commands.fused_commands(commands.classify_commands(log)).orderBy("seq", "part").collect()
    assert [(r.seq, r.part, r.command, r.kind, r.track, r.lost_run) for r in got] == [
        (0, 1, "START_TRACK_1", "start", 1, True), (0, 2, "STATUS", "status", None, False),
        (1, 1, "START_TRACK_2", "start", 2, False), (1, 2, "STOP_SIMULATION", "stop", None, False),
        (3, 1, "STATUS", "status", None, False), (3, 2, "START_TRACK_3", "start", 3, False),
        (3, 3, "START_TRACK_1", "start", 1, True), (3, 4, "STATUS", "status", None, False)]


@pytest.mark.parametrize("dataset", DATASETS)
def test_field_catalog(spark, dataset):
    root = data_dir(dataset)
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    found = defaultdict(list)
    for push, _, record in model.records(root):
        for field, value in record.items():
            found[field, kinds.get(type(value), "number")].append(push)
    expected = []
    for (field, kind), pushes in found.items():
        known, plain = field in audits.WIRE_FIELDS, field.strip().lower()
        times = [p["received_at"] for p in pushes]
        expected.append({"field": field, "kind": kind, "records": len(pushes), "devices": len({p["device_id"] for p in pushes}), "first_at": min(times),
                         "last_at": max(times), "expected": known, "resembles": plain if not known and plain in audits.WIRE_FIELDS else None})
    columns = list(expected[0])
    assert spark_set(audits.field_catalog(spark, root), columns) == as_set(expected, columns)


def test_outages_of_made_up_machines(spark):
    """Every moment is checked: those of pushes and one between each two of them."""
    start = datetime(2025, 3, 1)
    hours = {1: [0, 1, 5, 9, 10], 2: [0, 2, 5, 9], 3: [1, 2, 9, 10, 12], 4: [0, 1, 4, 7, 8, 20], 5: [3]}
    places = {1: ("a", "x"), 2: ("a", "x"), 3: ("a", "y"), 4: ("b", "unknown"), 5: ("unknown", "unknown")}
    pushes = spark.createDataFrame([(d, start + timedelta(hours=h)) for d, hs in hours.items() for h in hs + hs[:1]], "device_id long, received_at timestamp")
    machines = spark.createDataFrame([(d, *place) for d, place in places.items()], "device_id long, city string, site string")
    groups = {("all", None, None): set(places)}
    for d, (city, site) in places.items():
        if site != "unknown":
            groups.setdefault(("site", city, site), set()).add(d)
        if city != "unknown":
            groups.setdefault(("city", city, None), set()).add(d)
    spans = {d: [(a, b) for a, b in zip(hs, [*hs[1:], 20]) if b - a > 2] for d, hs in hours.items()}
    expected = []
    for group, members in groups.items():
        begun = None
        for half in range(42):  # even ones are the hours themselves
            silent = sum(any(2 * a < half < 2 * b for a, b in spans[d]) for d in members)
            if 2 * silent > len(members) and silent >= 2:
                begun, most = (half // 2, silent) if begun is None else (begun, max(most, silent))
            elif begun is not None:
                expected.append((*group, start + timedelta(hours=begun), start + timedelta(hours=(half + 1) // 2), len(members), most))
                begun = None
    got = audits.outages(audits.silent_times(pushes), machines)
    assert len(expected) > 4 and sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("dataset", DATASETS)
def test_scale_calibration(spark, dataset):
    root = data_dir(dataset)
    counts = defaultdict(list)
    for row in model.edges_and_counts(root)[1]:
        counts[row["boot_id"]].append((row["tick"], row["count_1"]))
    blocks = {(r.boot_id, r.block): r for r in firmware.block_average(spark, root).collect()}
    held = lambda boot, block: max((c for c in counts[boot] if c[0] <= 20 * block), default=(0, 0))[1]
    ratios = defaultdict(list)
    for (boot, block), row in blocks.items():
        after = blocks.get((boot, block + 1))
        if after and row.mean is not None and after.mean is not None and held(boot, block + 1) > held(boot, block):
            ratios[row.device_id].append((after.mean - row.mean) / (held(boot, block + 1) - held(boot, block)))
    got = {r.device_id: (r.pairs, r.units_per_gram, r.weight_error) for r in audits.scale_calibration(spark, root).collect()}
    assert set(got) == set(ratios)
    for device, values in ratios.items():
        units = median(values) / 5.1
        assert got[device] == (len(values), pytest.approx(units), pytest.approx(units / 992 - 1))


def test_pushes_match_snapshots(spark):
    # Made-up snapshots and records of one machine.
    t = datetime(2025, 3, 1, 12)
    kind = "device_id long, boot_id long, tick long, ts timestamp_ntz, count_total long, count_1 long, count_2 long, count_3 long"
    due = spark.createDataFrame([(1, 1, i, t + timedelta(seconds=40 * i), 5 * i, 5 * i, 0, 0) for i in range(6)] + [(1, 2, 0, None, 5, 5, 0, 0)], kind)
    arrived = [("a", 0, 0, 0), ("b", 45, 5, 5), ("c", 45, 5, 5), ("d", 80, 11, 11), ("e", 181, 15, 15), ("f", 160, 99, 21), ("g", 270, 25, 25)]
    records = spark.createDataFrame([(1, p, 0, t + timedelta(seconds=s), total, boxes, 0, 0) for p, s, total, boxes in arrived],
                                    kind.replace("boot_id long, tick long", "push_id string, position int"))
    got = {(r.boot_id, r.tick, r.push_id, r.same) for r in audits.matched_pushes(due, records).collect()}
    assert got == {(1, 0, "a", True), (1, 1, "b", True), (1, 1, "c", True), (1, 2, "d", False), (1, 4, "f", False)}


@pytest.mark.parametrize("dataset", DATASETS)
def test_push_reconciliation_covers_every_snapshot(spark, dataset):
    root = data_dir(dataset)
    result = audits.push_reconciliation(spark, root)
    arrived = defaultdict(list)
    for r in model.clean_snapshots(root):
        if r["ts"] is not None:
            arrived[r["device_id"]].append(r)
    expected = []
    for s in firmware.assemble_snapshots(spark, root).collect():
        boxes = lambda r: r["count_1"] + r["count_2"] + r["count_3"]
        near = [r for r in arrived[s.device_id] if s.ts and abs((r["ts"] - s.ts).total_seconds()) <= 60
                and (abs(r["count_total"] - s.count_total) <= 2 or abs(boxes(r) - boxes(s)) <= 2)]
        same = any(all(r[c] == s[c] for c in audits.COUNTS) for r in near)
        status = "lost" if not near else "differs" if not same else "repeated" if len(near) > 1 else "received"
        expected.append({"boot_id": s.boot_id, "tick": s.tick, "copies": len(near) if s.ts else None, "status": status if s.ts else None})
    columns = ["boot_id", "tick", "copies", "status"]
    assert spark_set(result, columns) == as_set(expected, columns)


@pytest.mark.parametrize("dataset", DATASETS)
def test_track_legs(spark, dataset):
    root = data_dir(dataset)
    tracks = {t["track_id"]: [(p["x"], p["y"]) for p in t["waypoints"]] for t in model.rows(root, "tracks")}
    progress, stalls, outcomes = model.trajectories(root)
    target, stalled = {(p["run_id"], p["step"]): p["target_out"] for p in progress}, {(s["run_id"], s["step"]) for s in stalls}
    lost_runs = {o["run_id"] for o in outcomes if o["outcome"] in ("timeout", "open")}

    def off(p, points):
        best = math.inf
        for (ax, ay), (bx, by) in zip(points, points[1:]):
            length = (bx - ax) ** 2 + (by - ay) ** 2
            along = min(1.0, max(0.0, ((p["x"] - ax) * (bx - ax) + (p["y"] - ay) * (by - ay)) / length)) if length else 0.0
            best = min(best, math.hypot(p["x"] - ax - along * (bx - ax), p["y"] - ay - along * (by - ay)))
        return best

    legs = defaultdict(lambda: defaultdict(list))
    for run, poses in model.poses_by_run(root).items():
        if (track := poses[0]["track_id"]) in tracks:
            for p in poses:
                legs[track, target[run, p["step"]]][run].append(p)
    last = {run: target[run, poses[-1]["step"]] for run, poses in model.poses_by_run(root).items() if poses[0]["track_id"] in tracks}
    expected = []
    for (track, leg), runs in legs.items():
        poses = [p for of in runs.values() for p in of]
        expected.append({
            "track_id": track, "leg": leg, "runs": len(runs), "lost": sum(run in lost_runs and last[run] == leg for run in runs),
            "mean_s": sum(of[-1]["elapsed_s"] - of[0]["elapsed_s"] for of in runs.values()) / len(runs),
            "stalls": sum((p["run_id"], p["step"]) in stalled for p in poses), "overspeed": sum(math.hypot(p["vx"], p["vy"]) > 8 for p in poses),
            "max_off": max(off(p, tracks[track]) for p in poses)})
    columns = list(expected[0])
    assert spark_set(carts.track_leg_report(spark, root), columns) == as_set(expected, columns)
