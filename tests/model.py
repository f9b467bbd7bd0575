"""A brute-force, single-process model of the jobs, written straight from their definitions.

It reads the raw Parquet tables with pyarrow and computes each result with plain Python loops,
so the Spark jobs can be compared with an independent implementation on small inputs. It is
deliberately naive: every rule is applied literally, row by row, in the documented order.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

FACE = {1: 50, 2: 200, 3: 1000}
COUNT_FIELDS = [("conteo_global", "count_total"), ("conteo_caja1", "count_1"), ("conteo_caja2", "count_2"), ("conteo_caja3", "count_3")]
MEASURE_FIELDS = [("caja1", "weight_1"), ("caja2", "weight_2"), ("caja3", "weight_3"), ("errores_clasificacion", "errors")]
TIME_FIELD = "fecha_hora_recoleccion"
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$")


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


# ---- snapshots -----------------------------------------------------------------------------


def _kind(body):
    if body is None:
        return "missing", None
    try:
        value = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid", None
    if isinstance(value, dict):
        return "object", value
    if isinstance(value, list):
        return "array", value
    if isinstance(value, str):
        return "string", value
    if isinstance(value, bool):
        return "boolean", value
    if value is None:
        return "null", value
    return "number", value


def pushes(root):
    seen = {}
    for r in rows(root, "snapshot_pushes"):
        seen.setdefault(r["push_id"], r)
    return list(seen.values())


def records(root):
    out = []
    for p in pushes(root):
        kind, value = _kind(p["body"])
        if kind == "object":
            out.append((p, 0, value))
        elif kind == "array":
            for i, item in enumerate(value):
                if isinstance(item, dict):
                    out.append((p, i, item))
    return out


def _is_numeric(v):
    if isinstance(v, bool) or v is None:
        return False
    if isinstance(v, (int, float)):
        return math.isfinite(v)
    if isinstance(v, str):
        t = v.strip(" ")
        return bool(PLAIN.match(t)) and math.isfinite(float(t))
    return False


def count_of(v):
    if not _is_numeric(v):
        return 0
    if isinstance(v, int):
        n = v
    else:
        from decimal import Decimal

        n = int(Decimal(str(v).strip(" ")))
    return n if -(2**63) <= n < 2**63 else 0


def measure_of(v):
    return float(v.strip(" ") if isinstance(v, str) else v) if _is_numeric(v) else 0.0


def parse_time(v):
    if not isinstance(v, str):
        return None
    t = v.strip(" ")
    if not TIME_RE.match(t):
        return None
    t = t.replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return datetime.strptime(t, fmt)
        except ValueError:
            continue
    return None


def _cart_int(rec, name):
    v = rec.get(name)
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None


def _cart_bool(rec, name):
    v = rec.get(name)
    return v if isinstance(v, bool) else None


def clean_snapshots(root):
    recs = records(root)
    by_device = defaultdict(list)
    for p, pos, rec in recs:
        by_device[p["device_id"]].append((p["push_id"].encode(), pos, p, rec))
    out = []
    for dev, items in by_device.items():
        items.sort(key=lambda t: (t[0], t[1]))
        sends_time = any(TIME_FIELD in rec for *_, rec in items)
        for seq, (_, pos, p, rec) in enumerate(items, start=1):
            ts = parse_time(rec.get(TIME_FIELD))
            if ts is None and sends_time:
                continue
            row = {"device_id": dev, "seq": seq, "push_id": p["push_id"], "position": pos, "ts": ts}
            for w, c in COUNT_FIELDS:
                row[c] = count_of(rec.get(w))
            for w, c in MEASURE_FIELDS:
                row[c] = measure_of(rec.get(w))
            pc = _cart_int(rec, "posicion_carro")
            row["cart_position"] = pc if pc is not None else _cart_int(rec, "Posicion_Carro")
            mv = _cart_bool(rec, "movimiento_carro")
            row["cart_moving"] = mv if mv is not None else _cart_bool(rec, "Movimiento_carro")
            _value(row)
            out.append(row)
    return out


def _value(row):
    for k in (1, 2, 3):
        row[f"value_{k}"] = row[f"count_{k}"] * FACE[k]
    row["value_total"] = row["value_1"] + row["value_2"] + row["value_3"]


def _order(row):
    return (row["ts"] is not None, row["ts"] or datetime.min, row["seq"])


def repaired(root):
    by_device = defaultdict(list)
    for r in clean_snapshots(root):
        by_device[r["device_id"]].append(dict(r))
    out = []
    cols = ["count_total", "count_1", "count_2", "count_3", "weight_1", "weight_2", "weight_3"]
    for items in by_device.values():
        items.sort(key=_order)
        best = {}
        for r in items:
            for c in cols:
                best[c] = r[c] if c not in best else max(best[c], r[c])
                r[c] = best[c]
            _value(r)
            out.append(r)
    return out


def device_kpis(root):
    by_device = defaultdict(list)
    for r in repaired(root):
        by_device[r["device_id"]].append(r)
    out = []
    for dev, items in by_device.items():
        last = max(items, key=_order)
        out.append({"device_id": dev, "records": len(items), "count_total": last["count_total"],
                    "value_total": last["value_total"], "errors": last["errors"]})
    return out


def latest_record(root):
    by_device = defaultdict(list)
    for r in repaired(root):
        by_device[r["device_id"]].append(r)
    return [max(items, key=_order) for items in by_device.values()]


def coverage(root):
    by_device = defaultdict(list)
    for r in clean_snapshots(root):
        by_device[r["device_id"]].append(r)
    out = []
    for dev, items in by_device.items():
        times = [r["ts"] for r in items if r["ts"] is not None]
        out.append({"device_id": dev, "records": len(items), "first_ts": min(times, default=None), "last_ts": max(times, default=None)})
    return out


# ---- beam samples --------------------------------------------------------------------------


def clean_samples(root):
    best = {}
    for r in rows(root, "beam_samples"):
        if r["ir_1"] is None or r["ir_2"] is None or r["ir_3"] is None:
            continue
        key = (r["boot_id"], r["tick"])
        rank = (r["received_at"], r["ir_1"], r["ir_2"], r["ir_3"], r["device_id"], r["sample_ts"],
                r["send_ok"] is not None, bool(r["send_ok"]), r["link_up"] is not None, bool(r["link_up"]))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    out = []
    for (boot, tick), (_, r) in best.items():
        out.append({"device_id": r["device_id"], "boot_id": boot, "tick": tick, "sample_ts": r["sample_ts"],
                    "ir_1": r["ir_1"], "ir_2": r["ir_2"], "ir_3": r["ir_3"],
                    "send_ok": True if r["send_ok"] is None else r["send_ok"],
                    "link_up": True if r["link_up"] is None else r["link_up"]})
    return out


def _by_boot(samples):
    boots = defaultdict(list)
    for s in samples:
        boots[s["boot_id"]].append(s)
    for items in boots.values():
        items.sort(key=lambda s: s["tick"])
    return boots


def edges_and_counts(root):
    edges, counts = [], []
    for boot, items in _by_boot(clean_samples(root)).items():
        prev = None
        c = [0, 0, 0]
        for s in items:
            for k in (1, 2, 3):
                if prev is not None:
                    if prev[f"ir_{k}"] == 1 and s[f"ir_{k}"] == 0:
                        c[k - 1] += 1
                        edges.append({"device_id": s["device_id"], "boot_id": boot, "tick": s["tick"], "box": k, "direction": "fall", "sample_ts": s["sample_ts"]})
                    elif prev[f"ir_{k}"] == 0 and s[f"ir_{k}"] == 1:
                        edges.append({"device_id": s["device_id"], "boot_id": boot, "tick": s["tick"], "box": k, "direction": "rise", "sample_ts": s["sample_ts"]})
            prev = s
            counts.append({**s, "count_1": c[0], "count_2": c[1], "count_3": c[2], "count_total": sum(c)})
    return edges, counts


def triggers(root):
    _, counts = edges_and_counts(root)
    snaps, dispatches = [], []
    by_boot = defaultdict(list)
    for s in counts:
        by_boot[s["boot_id"]].append(s)
    for boot, items in by_boot.items():
        items.sort(key=lambda s: s["tick"])
        mark, marks = 0, [0, 0, 0]
        for s in items:
            cs = [s["count_1"], s["count_2"], s["count_3"]]
            for k in range(3):
                if cs[k] >= marks[k] + 5:
                    if s["send_ok"]:
                        marks[k] = cs[k]
                        dispatches.append({"device_id": s["device_id"], "boot_id": boot, "tick": s["tick"], "box": k + 1, "count": cs[k]})
                    break
            if s["link_up"] and s["count_total"] >= mark + 5:
                mark = s["count_total"]
                snaps.append({k: s[k] for k in ("device_id", "boot_id", "tick", "count_total", "count_1", "count_2", "count_3")})
    return snaps, dispatches


def signed_samples(root):
    groups = defaultdict(list)
    for r in rows(root, "load_cell_samples"):
        groups[(r["boot_id"], r["sample_no"])].append(r)
    out = {}
    for key, items in groups.items():
        words = {r["word"] for r in items}
        if len(words) == 1 and None not in words:
            w = words.pop()
            out[key] = (items[0]["device_id"], w - (1 << 24) if w >= (1 << 23) else w)
        else:
            out[key] = (items[0]["device_id"], None)
    return out


def weights(root):
    signed = signed_samples(root)
    tare = defaultdict(list)
    blocks = defaultdict(list)
    devices = {}
    for (boot, no), (dev, v) in signed.items():
        devices[boot] = dev
        if 4 <= no <= 23 and v is not None:
            tare[boot].append(v)
        if no >= 24:
            blocks[(boot, (no - 24) // 3)].append(v)
    out = []
    for (boot, b), vals in blocks.items():
        good = [v for v in vals if v is not None]
        mean = sum(good) / 3 if len(good) == 3 else None
        offset = sum(tare[boot]) / len(tare[boot]) if tare[boot] else None
        grams = (mean - offset) / 992.0 if mean is not None and offset is not None else 0.0
        out.append({"device_id": devices[boot], "boot_id": boot, "block": b, "tick": 20 * b, "grams": grams})
    return out


# ---- commands and carts --------------------------------------------------------------------


def _strip(s):
    return s.strip()


def classify_commands(root):
    seen = {}
    for r in rows(root, "cart_commands"):
        seen.setdefault((r["device_id"], r["seq"]), r)
    out = []
    for (dev, seq), r in seen.items():
        if r["payload"] is None:
            continue
        command = _strip(r["payload"].upper())
        if not command:
            continue
        track = {"START_TRACK_1": 1, "START_TRACK_2": 2, "START_TRACK_3": 3}.get(command)
        kind = "start" if track else "stop" if command == "STOP_SIMULATION" else "status" if command == "STATUS" else "invalid"
        out.append({"device_id": dev, "seq": seq, "ts": r["ts"], "command": command, "kind": kind, "track": track})
    return out


def command_replies(root):
    by_device = defaultdict(list)
    for c in classify_commands(root):
        by_device[c["device_id"]].append(c)
    out = []
    for dev, items in by_device.items():
        items.sort(key=lambda c: c["seq"])
        active = False
        for c in items:
            state = None
            if c["kind"] == "start":
                reply, active = "OK", True
            elif c["kind"] == "stop":
                reply = "OK" if active else "INFO"
                active = False
            elif c["kind"] == "status":
                reply, state = "OK", "running" if active else "idle"
            else:
                reply = "ERROR"
            out.append({"device_id": dev, "seq": c["seq"], "kind": c["kind"], "reply": reply, "status_state": state, "active_after": active})
    return out


def command_sessions(root):
    by_device = defaultdict(list)
    for c in classify_commands(root):
        if c["kind"] in ("start", "stop"):
            by_device[c["device_id"]].append(c)
    out = []
    for dev, items in by_device.items():
        items.sort(key=lambda c: c["seq"])
        for i, c in enumerate(items):
            if c["kind"] != "start":
                continue
            nxt = items[i + 1] if i + 1 < len(items) else None
            out.append({"device_id": dev, "start_seq": c["seq"], "track": c["track"], "start_ts": c["ts"],
                        "end_seq": nxt["seq"] if nxt else None, "end_ts": nxt["ts"] if nxt else None,
                        "end_reason": "open" if nxt is None else "replaced" if nxt["kind"] == "start" else "stopped"})
    return out


def poses_by_run(root):
    seen = {}
    for r in rows(root, "cart_poses"):
        seen.setdefault((r["run_id"], r["step"]), r)
    runs = defaultdict(list)
    for r in seen.values():
        runs[r["run_id"]].append(r)
    for items in runs.values():
        items.sort(key=lambda r: r["step"])
    return runs


def _wrap(a):
    while a > math.pi:
        a -= 2 * math.pi
    while a < -math.pi:
        a += 2 * math.pi
    return a


def trajectories(root):
    tracks = {t["track_id"]: t for t in rows(root, "tracks")}
    progress, stalls, outcomes = [], [], []
    for run, items in poses_by_run(root).items():
        track_id = items[0]["track_id"]
        t = tracks.get(track_id)
        pts = [(p["x"], p["y"]) for p in t["waypoints"]] if t else []
        limit = t["limit_s"] if t else 180
        n = len(pts)
        target, anchor, counter = 0, (0.0, 0.0), 0
        outcome = None
        for p in items:
            x, y = p["x"], p["y"]
            if math.hypot(x - anchor[0], y - anchor[1]) < 0.1:
                counter += 1
            else:
                counter, anchor = 0, (x, y)
            if counter > 120:
                stalls.append({"run_id": run, "step": p["step"], "x": x, "y": y})
                counter = 0
            t_out = None
            if pts:
                t_in = target
                d = math.hypot(pts[t_in][0] - x, pts[t_in][1] - y)
                if d < 1.5 and t_in < n - 1:
                    target += 1
                t_out = target
                h = _wrap(math.atan2(pts[t_out][1] - y, pts[t_out][0] - x) - p["yaw"])
                progress.append({"run_id": run, "step": p["step"], "target_in": t_in, "dist": d, "target_out": t_out, "heading_error": h})
            if outcome is None:
                if p["elapsed_s"] > limit:
                    outcome = ("timeout", p["step"], p["elapsed_s"])
                elif pts and t_out >= n - 2 and math.hypot(x - pts[0][0], y - pts[0][1]) < 2.0:
                    outcome = ("lap", p["step"], p["elapsed_s"])
                elif pts and track_id in (2, 3) and t_out >= n - 1 and math.hypot(x - pts[-1][0], y - pts[-1][1]) < 2.0:
                    outcome = ("end", p["step"], p["elapsed_s"])
        o = outcome or ("open", None, None)
        outcomes.append({"run_id": run, "track_id": track_id, "outcome": o[0], "step": o[1], "elapsed_s": o[2]})
    return progress, stalls, outcomes


def quarantine(root):
    """Distinct pushes without any record, with the JSON kind of their body and the reason."""
    with_records = {p["push_id"] for p, _, _ in records(root)}
    out = []
    for p in pushes(root):
        if p["push_id"] in with_records:
            continue
        kind, _ = _kind(p["body"])
        reason = "no record in array" if kind in ("object", "array") else f"body is {kind}"
        out.append({"device_id": p["device_id"], "push_id": p["push_id"], "kind": kind, "reason": reason})
    return out


def device_activity(root):
    """Per device and UTC day: clean samples, coins, snapshot and dispatch firings, pushes received."""
    out = defaultdict(lambda: [0, 0, 0, 0, 0])
    edges, counts = edges_and_counts(root)
    sample_ts = {(s["boot_id"], s["tick"]): s["sample_ts"] for s in counts}
    for s in counts:
        out[(s["device_id"], s["sample_ts"].date())][0] += 1
    for e in edges:
        if e["direction"] == "fall":
            out[(e["device_id"], e["sample_ts"].date())][1] += 1
    snaps, dispatches = triggers(root)
    for index, fired in ((2, snaps), (3, dispatches)):
        for f in fired:
            out[(f["device_id"], sample_ts[(f["boot_id"], f["tick"])].date())][index] += 1
    for p in pushes(root):
        out[(p["device_id"], p["received_at"].date())][4] += 1
    names = ["samples", "coins", "snapshots", "dispatches", "pushes"]
    return [{"device_id": d, "day": day, **dict(zip(names, v))} for (d, day), v in out.items()]


def site_value_rollup(root):
    """Money and coins held per (city, site), per city and overall, from the KPIs and the register."""
    register = {d["device_id"]: d for d in rows(root, "devices")}
    totals = defaultdict(lambda: [0, 0, 0])
    for k in device_kpis(root):
        d = register.get(k["device_id"])
        if d is None:
            city, site = "unknown", "unknown"
        else:
            city = d["city"]
            site = " ".join((d["site"] or "").split()).lower() or "unknown"
        for key in (("site", city, site), ("city", city, None), ("all", None, None)):
            t = totals[key]
            t[0] += 1
            t[1] += k["value_total"]
            t[2] += k["count_total"]
    return [{"level": l, "city": c, "site": s, "devices": t[0], "value_total": t[1], "count_total": t[2]}
            for (l, c, s), t in totals.items()]


REPAIRED = ["count_total", "count_1", "count_2", "count_3", "weight_1", "weight_2", "weight_3"]


def repair_adjustments(root):
    """Per device and repaired column: rows lifted by the repair and the largest lift."""
    before = {(r["device_id"], r["seq"]): r for r in clean_snapshots(root)}
    out = {}
    for r in repaired(root):
        original = before[(r["device_id"], r["seq"])]
        for c in REPAIRED:
            lifted, largest = out.get((r["device_id"], c), (0, 0.0))
            lift = float(r[c] - original[c])
            if lift > 0:
                lifted, largest = lifted + 1, max(largest, lift)
            out[(r["device_id"], c)] = (lifted, largest)
    return [{"device_id": d, "column_name": c, "rows_lifted": n, "max_lift": m} for (d, c), (n, m) in out.items()]


def numbered(root, newest_first_order):
    """Rows numbered per device: ascending (ts, seq) on clean rows, or newest first on repaired rows."""
    source = repaired(root) if newest_first_order else clean_snapshots(root)
    by_device = defaultdict(list)
    for r in source:
        by_device[r["device_id"]].append(r)
    out = []
    for items in by_device.values():
        if newest_first_order:
            dated = sorted((r for r in items if r["ts"] is not None), key=lambda r: (r["ts"], r["seq"]), reverse=True)
            undated = sorted((r for r in items if r["ts"] is None), key=lambda r: r["seq"], reverse=True)
            ordered = dated + undated
        else:
            ordered = sorted(items, key=_order)
        for pos, r in enumerate(ordered, start=1):
            out.append({"device_id": r["device_id"], "seq": r["seq"], "ts": r["ts"], "pos": pos,
                        "value_total": r["value_total"]})
    return out


FACES = {1: (50, "50 pesos"), 2: (200, "200 pesos"), 3: (1000, "1000 pesos")}


def box_views(root):
    """Per-box rows of each latest repaired record, with denominations, shares and leaders."""
    boxes, leaders = [], []
    for r in latest_record(root):
        rows_ = [(k, r[f"count_{k}"], r[f"count_{k}"] * FACES[k][0]) for k in (1, 2, 3)]
        coin_sum = sum(c for _, c, _ in rows_)
        value_sum = sum(v for _, _, v in rows_)
        for k, c, v in rows_:
            boxes.append({
                "device_id": r["device_id"], "box": k, "coins": c, "value": v,
                "face_value": FACES[k][0], "name": FACES[k][1], "label": f"Caja {k} ({FACES[k][1]})",
                "coin_share": c / coin_sum if coin_sum else None,
                "value_share": v / value_sum if value_sum else None,
                "total_value": value_sum,
            })
        coin_box = min(rows_, key=lambda t: (-t[1], t[0]))
        value_box = min(rows_, key=lambda t: (-t[2], t[0]))
        leaders.append({"device_id": r["device_id"], "coin_box": coin_box[0], "max_coins": coin_box[1],
                        "value_box": value_box[0], "max_value": value_box[2]})
    return boxes, leaders


SERIES = ["count_1", "count_2", "count_3", "value_1", "value_2", "value_3", "value_total", "weight_1", "weight_2", "weight_3"]


def history_series(root):
    """Ten rows per dated repaired row: each plotted series as a double."""
    return [{"device_id": r["device_id"], "seq": r["seq"], "ts": r["ts"], "metric": m, "value": float(r[m])}
            for r in repaired(root) if r["ts"] is not None for m in SERIES]


def daily_collections(root):
    """Per device and day: rows, the day's last repaired totals, and the gain over the previous day."""
    by_day = defaultdict(list)
    for r in repaired(root):
        if r["ts"] is not None:
            by_day[(r["device_id"], r["ts"].date())].append(r)
    out, previous = [], {}
    for (device, day) in sorted(by_day):
        last = max(by_day[(device, day)], key=_order)
        prev_count, prev_value = previous.get(device, (0, 0))
        out.append({"device_id": device, "day": day, "records": len(by_day[(device, day)]),
                    "end_count": last["count_total"], "end_value": last["value_total"],
                    "coins": max(last["count_total"] - prev_count, 0), "value": max(last["value_total"] - prev_value, 0)})
        previous[device] = (last["count_total"], last["value_total"])
    return out


def display_text(root):
    """Display strings of each latest repaired record, and wire and report forms of every time."""
    measures = [{
        "device_id": r["device_id"],
        "value_text": f"${r['value_total']:,} COP",
        "count_text_total": f"{r['count_total']:,}",
        "count_text_1": f"{r['count_1']:,}",
        "count_text_2": f"{r['count_2']:,}",
        "count_text_3": f"{r['count_3']:,}",
        "weight_text": format(r["weight_1"], ".2f"),
    } for r in latest_record(root)]
    times = [{
        "device_id": r["device_id"], "seq": r["seq"],
        "wire_ts": r["ts"].strftime("%Y-%m-%d %H:%M:%S") if r["ts"] else None,
        "report_ts": r["ts"].strftime("%Y-%m-%d %H:%M") if r["ts"] else "N/A",
    } for r in clean_snapshots(root)]
    return measures, times


NUMERIC_WIRE = ["conteo_global", "conteo_caja1", "conteo_caja2", "conteo_caja3", "caja1", "caja2", "caja3",
                "errores_clasificacion"]


def snapshot_quality(root):
    """Per device in the export: rows, pushes, empty pushes, records, coerced cells, undated and alternate spellings."""
    out = defaultdict(lambda: {"push_rows": 0, "pushes": 0, "empty_pushes": 0, "records": 0, "coerced_cells": 0,
                               "undated": 0, "alt_spelling": 0})
    for r in rows(root, "snapshot_pushes"):
        out[r["device_id"]]["push_rows"] += 1
    with_records = {p["push_id"] for p, _, _ in records(root)}
    for p in pushes(root):
        out[p["device_id"]]["pushes"] += 1
        if p["push_id"] not in with_records:
            out[p["device_id"]]["empty_pushes"] += 1
    kept = {(r["push_id"], r["position"]) for r in clean_snapshots(root)}
    for p, pos, rec in records(root):
        d = out[p["device_id"]]
        d["records"] += 1
        d["coerced_cells"] += sum(1 for f in NUMERIC_WIRE if rec.get(f) is not None and not _is_numeric(rec[f]))
        d["undated"] += (p["push_id"], pos) not in kept
        d["alt_spelling"] += ("Posicion_Carro" in rec and "posicion_carro" not in rec) or (
            "Movimiento_carro" in rec and "movimiento_carro" not in rec)
    return [{"device_id": dev, **v} for dev, v in out.items()]


# Symbols spoken as words, then symbols removed, in speech text (code points written out).
SPOKEN = [("❌", "Error:"), ("✅", "Éxito:"), ("\U0001f4a1", "Idea:"), ("⚠️", "Advertencia:"),
          ("\U0001f4cd", "Posición:")]
DROPPED = ["\U0001f4ca", "\U0001fa99", "⚖️", "\U0001f527", "\U0001f697", "\U0001f4b0", "\U0001f680", "⚙️"]


def question_rows(root):
    """Each user question with its machine's unrepaired record count and latest money value."""
    latest, counts = {}, defaultdict(int)
    for r in clean_snapshots(root):
        counts[r["device_id"]] += 1
        if r["device_id"] not in latest or _order(r) > _order(latest[r["device_id"]]):
            latest[r["device_id"]] = r
    messages = {}
    for m in rows(root, "chat_messages"):
        messages.setdefault((m["conv_id"], m["turn"]), m)
    out = []
    for (conv, turn), m in messages.items():
        text = m["text"]
        if text is None or m["role"].strip().casefold() != "user":
            continue
        for symbol, word in SPOKEN:
            text = text.replace(symbol, word)
        for symbol in DROPPED:
            text = text.replace(symbol, "")
        device = m["device_id"]
        out.append({"conv_id": conv, "turn": turn, "device_id": device, "question": text.strip(),
                    "records": counts.get(device, 0),
                    "value_total": latest[device]["value_total"] if device in latest else None})
    return out


def coin_gaps(root):
    """Per box, every gap in seconds between consecutive falls of that box within a boot, sorted."""
    edges, _ = edges_and_counts(root)
    by_key = defaultdict(list)
    for e in edges:
        if e["direction"] == "fall":
            by_key[(e["boot_id"], e["box"])].append((e["tick"], e["sample_ts"]))
    gaps = {1: [], 2: [], 3: []}
    for (_, box), falls in by_key.items():
        falls.sort()
        gaps[box] += [(b[1] - a[1]).total_seconds() for a, b in zip(falls, falls[1:])]
    return {box: sorted(values) for box, values in gaps.items()}


def lowpass(root):
    """y += 0.1 (x - y) over each boot's good samples from 24 on, seeded by the mean of good samples 1 to 3."""
    by_boot = defaultdict(dict)
    for (boot, no), (_, value) in signed_samples(root).items():
        by_boot[boot][no] = value
    out = []
    for boot, samples in by_boot.items():
        seed = [samples[n] for n in (1, 2, 3) if samples.get(n) is not None]
        y = sum(seed) / len(seed) if seed else None
        for no in sorted(samples):
            x = samples[no]
            if no < 24 or x is None:
                continue
            y = float(x) if y is None else y + 0.1 * (x - y)
            out.append({"boot_id": boot, "sample_no": no, "filtered": y})
    return out
