"""Hand-built cases for the rules each operator must follow, including awkward rows."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coinstream import schemas
from coinstream.functions.text import round_to_hundredths
from coinstream.operators import beams, boxes, chat, cleaning, commands, history, loadcell, repair, state, trajectories, triggers
from coinstream.sources import snapshot_export as export

T0 = datetime(2024, 1, 31, 10, 0, 0)


def pushes_df(spark, bodies, device_id=1):
    rows = [(push_id, device_id, T0, body) for push_id, body in bodies]
    return spark.createDataFrame(rows, schemas.SNAPSHOT_PUSHES)


# Made-up pushes covering the messy shapes a machine's export can hold.
EXPORT = [
    ("-a", '{"fecha_hora_recoleccion": "2024-01-31 10:00:00", "conteo_global": 5, "conteo_caja1": 3, '
           '"conteo_caja2": 1, "conteo_caja3": 1, "caja1": 6.0}'),
    ("-b", '[{"fecha_hora_recoleccion": "2024-01-31 10:02:00", "conteo_global": 5, "conteo_caja1": "abc", '
           '"conteo_caja2": 1, "conteo_caja3": 4, "caja1": -0.5}, 7, null]'),
    ("-c", '{"fecha_hora_recoleccion": "2024-01-31 10:01:00", "conteo_global": "10", "conteo_caja1": "5.9", '
           '"conteo_caja2": 3, "conteo_caja3": 2, "caja1": 10.25, "errores_clasificacion": 2}'),
    ("-d", '{"fecha_hora_recoleccion": "2024-01-32 00:00:01", "conteo_global": 99}'),
    ("-e", "noise"),
]


def test_export_records_and_cleaning(spark):
    pushes = pushes_df(spark, EXPORT + [("-a", EXPORT[0][1])])
    kinds = {r["push_id"]: (r["kind"], r["items"]) for r in export.classify_pushes(pushes).collect()}
    assert kinds == {"-a": ("object", None), "-b": ("array", 3), "-c": ("object", None), "-d": ("object", None), "-e": ("invalid", None)}
    assert export.flatten_records(pushes).count() == 4
    clean = cleaning.clean_snapshots(pushes)
    rows = {r["push_id"]: r for r in clean.collect()}
    assert set(rows) == {"-a", "-b", "-c"}
    assert rows["-b"]["count_1"] == 0 and rows["-c"]["count_1"] == 5 and rows["-c"]["count_total"] == 10
    assert rows["-b"]["value_total"] == 4200
    fixed = {r["push_id"]: r for r in repair.repair_monotonic(clean).collect()}
    b = fixed["-b"]
    assert (b["count_1"], b["count_2"], b["count_3"], b["count_total"], b["weight_1"], b["value_total"]) == (5, 3, 4, 10, 10.25, 4850)
    kpi = state.device_kpis(repair.repair_monotonic(clean)).first()
    assert (kpi["records"], kpi["count_total"], kpi["value_total"], kpi["errors"]) == (3, 10, 4850, 0.0)


def test_export_odd_shapes(spark):
    # Made-up bodies: nested lists, scalars, empty containers and trailing text.
    bodies = [
        ("-1", '[null, {"conteo_global": 5}, [{"conteo_global": 9}]]'),
        ("-2", "null"), ("-3", "5"), ("-4", "[]"), ("-5", "{}"), ("-6", '{"a": 1} x'), ("-7", None), ("-8", ' "txt" '),
    ]
    pushes = pushes_df(spark, bodies)
    kinds = {r["push_id"]: r["kind"] for r in export.classify_pushes(pushes).collect()}
    assert kinds == {"-1": "array", "-2": "null", "-3": "number", "-4": "array", "-5": "object", "-6": "invalid",
                     "-7": "missing", "-8": "string"}
    recs = sorted((r["push_id"], r["position"], r["n_keys"]) for r in export.flatten_records(pushes).collect())
    assert recs == [("-1", 1, 1), ("-5", 0, 0)]
    # No record carries the time key, so nothing is dropped and every time is null.
    clean = cleaning.clean_snapshots(pushes).collect()
    assert sorted((r["push_id"], r["count_total"], r["ts"]) for r in clean) == [("-1", 5, None), ("-5", 0, None)]


def test_coercion_and_cart_spellings(spark):
    body = ('{"conteo_global": " 7 ", "conteo_caja1": "7d", "conteo_caja2": "NaN", "conteo_caja3": -2.5, '
            '"caja1": "1e3", "caja2": true, "caja3": "Infinity", "errores_clasificacion": null, '
            '"Posicion_Carro": 2, "movimiento_carro": "yes", "Movimiento_carro": true, "extra": {"x": [1]}}')
    pushes = pushes_df(spark, [("-x", body)])
    row = cleaning.coerce_numeric(export.extract_records(pushes)).first()
    assert (row["count_total"], row["count_1"], row["count_2"], row["count_3"]) == (7, 0, 0, -2)
    assert (row["weight_1"], row["weight_2"], row["weight_3"], row["errors"]) == (1000.0, 0.0, 0.0, 0.0)
    typed = cleaning.typed_records(export.extract_records(pushes)).first()
    assert (typed["cart_position"], typed["cart_moving"]) == (2, True)
    table = export.records_to_table(pushes).first()
    assert table["posicion_carro"] == "2" and table["movimiento_carro"] == "yes"
    assert table["extra_keys"] == ["Movimiento_carro", "extra"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-04 10:11", datetime(2025, 3, 4, 10, 11)),
        ("2025-03-04T10:11:12.5", datetime(2025, 3, 4, 10, 11, 12, 500000)),
        ("2025-03-04", datetime(2025, 3, 4)),
        ("2025-03-32 00:00:05", None),
        ("2025-13-01 00:00:00", None),
        ("2025-03-04 24:00:00", None),
        ("04/03/2025 10:11", None),
        ("N/A", None),
    ],
)
def test_parse_event_time(spark, text, expected):
    pushes = pushes_df(spark, [("-t", '{"fecha_hora_recoleccion": "%s"}' % text)])
    row = cleaning.parse_event_time(export.extract_records(pushes)).first()
    assert row["raw"] == text and row["ts"] == expected


def beam_rows(spark, levels, link_down=(), boot_ts=datetime(2024, 1, 31, 23, 59, 58)):
    start = datetime(2024, 1, 31, 12, 0, 0)
    rows = []
    for tick, (a, b, c) in enumerate(levels):
        ts = start.replace(second=tick % 60)
        rows.append((7, 70, tick, ts, ts, a, b, c, True, tick not in link_down))
    samples = spark.createDataFrame(rows, schemas.BEAM_SAMPLES)
    boots = spark.createDataFrame([(70, 7, boot_ts, "1.0")], schemas.BOOTS)
    return samples, boots


def test_edges_on_one_beam(spark):
    samples, _ = beam_rows(spark, [(v, 1, 1) for v in (0, 1, 1, 0, 0, 1, 0)])
    edges = sorted((r["tick"], r["direction"]) for r in beams.detect_edges(beams.sample_scan(samples)).collect())
    assert edges == [(1, "rise"), (3, "fall"), (5, "rise"), (6, "fall")]


def test_alternating_beams_triggers(spark):
    alternating = [(1 - t % 2,) * 3 for t in range(24)]
    samples, boots = beam_rows(spark, alternating)
    events = triggers.trigger_events(beams.sample_scan(samples))
    dispatches = sorted((r["tick"], r["box"], r["count"]) for r in triggers.dispatch_trigger(events).collect())
    assert dispatches == [(9, 1, 5), (10, 2, 5), (11, 3, 6), (19, 1, 10), (20, 2, 10), (21, 3, 11)]
    snaps = triggers.snapshot_trigger(events)
    assert sorted((r["tick"], r["count_total"]) for r in snaps.collect()) == [(3, 6), (7, 12), (11, 18), (15, 24), (19, 30), (23, 36)]
    cart = sorted((r["tick"], r["cart_position"]) for r in triggers.attach_dispatch(snaps, triggers.dispatch_trigger(events)).collect())
    assert [p for _, p in cart] == [0, 0, 3, 0, 1, 0]
    samples, _ = beam_rows(spark, alternating, link_down=range(6))
    snaps = triggers.snapshot_trigger(triggers.trigger_events(beams.sample_scan(samples)))
    assert sorted((r["tick"], r["count_total"]) for r in snaps.collect()) == [(6, 9), (9, 15), (13, 21), (17, 27), (21, 33)]


def test_stamp_ticks_rolls_the_calendar(spark):
    samples, boots = beam_rows(spark, [(1, 1, 1)] * 24)
    stamped = {r["tick"]: r["device_ts"] for r in beams.stamp_ticks(samples, boots).collect()}
    assert stamped[23] == datetime(2024, 2, 1, 0, 0, 1)
    assert stamped[0] == datetime(2024, 1, 31, 23, 59, 59)


def load_cell(spark, words):
    rows = [(7, 70, no, w) for no, w in enumerate(words)]
    return spark.createDataFrame(rows, schemas.LOAD_CELL_SAMPLES)


def test_sign_extension_tare_grams_and_hold(spark):
    words = [0, 0, 0, 0] + [1000] * 20 + [2983, 2984, 2985] + [504] * 3
    signed = loadcell.signed_samples(load_cell(spark, words))
    tares = loadcell.tare_offset(signed)
    assert tares.first()["offset"] == 1000.0
    grams = sorted((r["tick"], r["grams"]) for r in loadcell.calibrate_weight(loadcell.block_average(signed), tares).collect())
    assert grams == [(0, 2.0), (20, -0.5)]
    samples, _ = beam_rows(spark, [(1, 1, 1)] * 25)
    held = dict((r["tick"], r["weight_1"]) for r in loadcell.hold_weight(samples, loadcell.calibrate_weight(loadcell.block_average(signed), tares)).collect())
    assert all(held[t] == 2.0 for t in range(20)) and held[20] == -0.5 and held[24] == -0.5
    edge = loadcell.signed_samples(load_cell(spark, [0x7FFFFF, 0x800000, 0xFFFFFF]))
    assert sorted(r["value"] for r in edge.collect()) == [-8388608, -1, 8388607]


def test_lowpass_seeded_by_startup_samples(spark):
    words = [5, 0, 0, 0] + [0] * 20 + [100, 100, 0]
    out = sorted((r["sample_no"], r["filtered"]) for r in loadcell.lowpass(loadcell.signed_samples(load_cell(spark, words))).collect())
    assert [round(v, 9) for _, v in out] == [10.0, 19.0, 17.1]


def test_block_average_needs_three_good_samples(spark):
    rows = [(7, 70, no, 10) for no in range(27)] + [(7, 70, 25, 11)]
    signed = loadcell.signed_samples(spark.createDataFrame(rows, schemas.LOAD_CELL_SAMPLES))
    block = loadcell.block_average(signed).first()
    assert (block["n"], block["mean"]) == (2, None)


def test_weight_rounding(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,), (-0.504,), (1234.5,)], "x double")
    got = [r[0] for r in df.select(round_to_hundredths(F.col("x"))).collect()]
    assert got == [2.67, 0.12, 0.38, -0.5, 1234.5]


def test_formatting(spark):
    latest = spark.createDataFrame(
        [(1, 4850, 12345, 5, 3, 4, 2.675), (2, -1500, 0, 0, 0, 0, 1234.5)],
        "device_id long, value_total long, count_total long, count_1 long, count_2 long, count_3 long, weight_1 double",
    )
    got = {r["device_id"]: r for r in history.format_measures(latest).collect()}
    assert (got[1]["value_text"], got[1]["count_text_total"], got[1]["weight_text"]) == ("$4,850 COP", "12,345", "2.67")
    assert (got[2]["value_text"], got[2]["weight_text"]) == ("$-1,500 COP", "1234.50")


def test_boxes_shares_and_leaders(spark):
    latest = spark.createDataFrame([(1, 5, 3, 4), (2, 20, 5, 1), (3, 0, 0, 0)], "device_id long, count_1 long, count_2 long, count_3 long")
    breakdown = boxes.box_breakdown(latest)
    shares = {(r["device_id"], r["box"]): r for r in boxes.box_shares(breakdown).collect()}
    assert shares[(1, 1)]["coin_share"] == pytest.approx(5 / 12) and shares[(1, 3)]["value_share"] == pytest.approx(4000 / 4850)
    assert shares[(1, 1)]["total_value"] == 4850 and shares[(3, 1)]["coin_share"] is None
    leaders = {r["device_id"]: r for r in boxes.leading_box(breakdown).collect()}
    assert (leaders[2]["coin_box"], leaders[2]["value_box"], leaders[2]["max_value"]) == (1, 1, 1000)
    labels = {r["box"]: r["label"] for r in boxes.with_denomination(breakdown).where("device_id = 1").collect()}
    assert labels == {1: "Caja 1 (50 pesos)", 2: "Caja 2 (200 pesos)", 3: "Caja 3 (1000 pesos)"}


def test_command_log_replay(spark):
    payloads = ["STATUS", "STOP_SIMULATION", " start_track_2\n", "STATUS", "START_TRACK_1START_TRACK_2", "START_TRACK_3",
                "STOP_SIMULATION", "   ", None, "ＳＴＡＴＵＳ", "status "]
    rows = [(9, seq, datetime(2025, 3, 1, 0, seq), p) for seq, p in enumerate(payloads, start=1)]
    log = spark.createDataFrame(rows + rows[:2], schemas.CART_COMMANDS)
    classified = commands.classify_commands(log)
    kinds = {r["seq"]: r["kind"] for r in classified.collect()}
    assert 8 not in kinds and 9 not in kinds and kinds[10] == "invalid" and kinds[11] == "status"
    replies = sorted((r["seq"], r["reply"], r["status_state"], r["active_after"]) for r in commands.command_replies(classified).collect())
    assert replies[:7] == [
        (1, "OK", "idle", False), (2, "INFO", None, False), (3, "OK", None, True), (4, "OK", "running", True),
        (5, "ERROR", None, True), (6, "OK", None, True), (7, "OK", None, False),
    ]
    sessions = sorted((r["start_seq"], r["track"], r["end_seq"], r["end_reason"]) for r in commands.command_sessions(classified).collect())
    assert sessions == [(3, 2, 6, "replaced"), (6, 3, 7, "stopped")]


def tracks_df(spark):
    loop = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    line = [(float(5 * i), 0.0) for i in range(6)]
    rows = [(1, "Lazo", 180, [{"x": x, "y": y} for x, y in loop]), (2, "Recta", 220, [{"x": x, "y": y} for x, y in line])]
    return spark.createDataFrame(rows, schemas.TRACKS)


def poses_df(spark, run_id, track_id, points, dt=1.0, yaw=0.0, velocities=None):
    rows = []
    for step, (x, y) in enumerate(points):
        vx, vy = velocities[step] if velocities else (0.0, 0.0)
        rows.append((run_id, 5, track_id, step, step * dt, x, y, yaw, vx, vy))
    return spark.createDataFrame(rows, schemas.CART_POSES)


def test_run_outcomes_lap_end_timeout_open(spark):
    tracks = tracks_df(spark)
    loop = poses_df(spark, 1, 1, [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)])
    line = poses_df(spark, 2, 2, [(5.0 * i, 0.0) for i in range(6)])
    late = spark.createDataFrame([(3, 5, 1, 0, 180.0, 0.0, 0.0, 0.0, 0.0, 0.0), (3, 5, 1, 1, 180.1, 0.0, 0.0, 0.0, 0.0, 0.0)], schemas.CART_POSES)
    unknown = poses_df(spark, 4, 9, [(1.5, 0.0), (3.0, 0.0)])
    poses = loop.unionByName(line).unionByName(late).unionByName(unknown)
    fold = trajectories.progress_fold(poses, tracks)
    out = {r["run_id"]: (r["outcome"], r["step"]) for r in trajectories.run_outcomes(fold, tracks).collect()}
    assert out == {1: ("lap", 4), 2: ("end", 5), 3: ("timeout", 1), 4: ("open", None)}
    named = {r["run_id"]: (r["name"], r["limit_s"], r["n_points"]) for r in trajectories.with_track(poses, tracks).collect()}
    assert named[4] == ("Pista Desconocida", 180, 0)


def test_progress_keeps_target_outside_radius(spark):
    poses = poses_df(spark, 1, 1, [(1.5, 0.0)])
    row = trajectories.progress_fold(poses, tracks_df(spark)).first()
    assert (row["target_in"], row["target_out"]) == (0, 0)


def test_stalls_need_an_anchor(spark):
    tracks = tracks_df(spark)
    still = poses_df(spark, 1, 1, [(0.0, 0.0)] * 250)
    creep = poses_df(spark, 2, 1, [(0.06 * i, 0.0) for i in range(250)])
    fold = trajectories.progress_fold(still.unionByName(creep), tracks)
    stalls = sorted((r["run_id"], r["step"]) for r in fold.where("stall").collect())
    assert stalls == [(1, 120), (1, 241)]


def test_heading_error_wraps_into_half_turns(spark):
    # Target straight behind (pi) and a quarter-turn error that wraps to -pi/2.
    tracks = spark.createDataFrame([(1, "T", 180, [{"x": 0.0, "y": 0.0}, {"x": -10.0, "y": 0.0}])], schemas.TRACKS)
    behind = poses_df(spark, 1, 1, [(5.0, 0.0)], yaw=0.0)
    quarter = poses_df(spark, 2, 1, [(5.0, 0.0)], yaw=-math.pi / 2)
    fold = {r["run_id"]: r["heading_error"] for r in trajectories.progress_fold(behind.unionByName(quarter), tracks).collect()}
    assert fold[1] == pytest.approx(math.pi) and fold[2] == pytest.approx(-math.pi / 2)


def test_heading_error_keeps_its_sign_at_half_turns(spark):
    # Straight ahead of a cart that turned: the error is minus the yaw.
    tracks = spark.createDataFrame([(1, "T", 180, [{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}])], schemas.TRACKS)
    turned = {1: 3 * math.pi, 2: -3 * math.pi, 3: math.pi, 4: 1e9}
    poses = None
    for run, yaw in turned.items():
        pose = poses_df(spark, run, 1, [(0.0, 0.0)], yaw=-yaw)
        poses = pose if poses is None else poses.unionByName(pose)
    got = {r["run_id"]: r["heading_error"] for r in trajectories.progress_fold(poses, tracks).collect()}
    assert [got[k] for k in (1, 2, 3)] == pytest.approx([math.pi, -math.pi, math.pi])
    assert got[4] == pytest.approx(math.remainder(1e9, math.tau))


def test_great_counts_do_not_overflow(spark):
    many = 9 * 10**18
    boxes_held = spark.createDataFrame([(1, 1, many, many), (1, 2, many, many), (1, 3, 0, 0)], "device_id bigint, box int, coins bigint, value bigint")
    assert [(r.coin_share, r.total_value) for r in boxes.box_shares(boxes_held).orderBy("box").collect()] == [(0.5, None), (0.5, None), (0.0, None)]
    # Made-up records with counts near the limits of a bigint.
    bodies = [f'{{"conteo_caja1": {count}, "fecha_hora_recoleccion": "2025-03-0{day} 10:00:00"}}' for day, count in ((1, many), (2, -many))]
    fixed = cleaning.clean_snapshots(pushes_df(spark, [(f"-{i}", body) for i, body in enumerate(bodies)]))
    lifts = {r.column_name: r.max_lift for r in repair.repair_adjustments(fixed).collect()}
    assert lifts["count_1"] == pytest.approx(2.0 * many)


def test_overspeed_is_strict(spark):
    poses = poses_df(spark, 1, 1, [(0.0, 0.0), (1.0, 0.0)], velocities=[(8.0, 0.0), (6.0, 6.0)])
    assert [r["step"] for r in trajectories.overspeed(poses).collect()] == [1]


def test_speech_text(spark):
    # Made-up assistant answers with the symbols speech synthesis cannot read.
    rows = [(1, 0, 5, "assistant", "❌ fallo ⚠️ ojo ⚠ sin selector \U0001f4b0 $1,500 COP ⚙️"), (1, 1, 5, "user", None)]
    msgs = spark.createDataFrame(rows, schemas.CHAT_MESSAGES)
    got = {r["turn"]: r["text"] for r in chat.normalize_messages(msgs).collect()}
    assert got[0] == "Error: fallo Advertencia: ojo ⚠ sin selector  $1,500 COP "
    assert got[1] is None


def test_history_views(spark):
    pushes = pushes_df(spark, EXPORT)
    clean = cleaning.clean_snapshots(pushes)
    fixed = repair.repair_monotonic(clean)
    assert history.history_series(fixed).count() == 30
    order = [r["push_id"] for r in history.chronological(clean).join(clean.select("seq", "push_id"), "seq").orderBy("pos").collect()]
    assert order == ["-a", "-c", "-b"]
    newest = sorted((r["pos"], r["value_total"]) for r in history.newest_first(fixed).collect())
    assert newest[0] == (1, 4850)
