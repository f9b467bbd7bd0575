"""Firmware triggers replayed over sample history: snapshots, cart dispatches and their records.

Both triggers are ordered folds per boot, because each decision moves a mark that the next
decision reads:

* snapshot: fires when the total count reaches mark + 5 with the link up; mark := total.
* dispatch: the lowest box whose count reaches its mark + 5; if the send succeeds one dispatch
  is made and that box's mark := its count; a failed send moves nothing and tries no other box.

Most ticks cannot fire either trigger, and they are dropped before the fold. A tick can only
matter if a coin fell on it or on one of the two ticks before, if a send failed on one of the
three ticks before (at most three boxes can be waiting, and each good tick serves one), or if
the link has just come back. Dropping the other ticks is exact.

A busy boot must not become one long task, so the fold runs segment by segment (``_segment``,
consecutive ticks) in three steps:

1. Counts never fall within a boot and a mark is always an earlier count, so a segment only
   sees how far each mark lies below the count at its first row, capped at 5: six classes for
   the snapshot mark, 6³ for the three dispatch marks. Every segment is folded in parallel from
   every class at once; states that meet are merged, so the extra work ends within a few coins.
   Segment 0 starts at the boot's start with all marks 0 and is folded from that start only.
   Each segment yields a small table: class in, marks out.
2. A streamed pass over those tables, one row per segment in order, carries the true classes
   from the boot's start (all marks 0) to every segment.
3. Every segment is folded again in parallel from its true marks, emitting the firings.

All rows stay integers, so the result is exactly that of one fold from the boot's start.
Folds stream Arrow batches and hold one segment's states, never a whole boot.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinstream.functions.text import round_to_hundredths
from coinstream.operators.beams import BOXES
from coinstream.tasks import ship_module

ship_module(__name__)

EVERY = 5
# How far a mark can usefully lie below the count: 0 to 4, or 5 meaning "already due".
MARK_CLASSES = EVERY + 1
# Every combination of the three dispatch marks' classes, in a fixed order.
DISPATCH_CLASSES = list(product(range(MARK_CLASSES), repeat=len(BOXES)))

EVENT_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("boot_id", T.LongType()),
    T.StructField("tick", T.LongType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("box", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("count_total", T.LongType()),
    T.StructField("count_1", T.LongType()),
    T.StructField("count_2", T.LongType()),
    T.StructField("count_3", T.LongType()),
])

SEGMENT_TABLE_SCHEMA = T.StructType([
    T.StructField("boot_id", T.LongType()),
    T.StructField("_segment", T.LongType()),
    T.StructField("first_total", T.LongType()),
    T.StructField("first_counts", T.ArrayType(T.LongType())),
    T.StructField("snapshot_out", T.ArrayType(T.LongType())),
    T.StructField("dispatch_out", T.ArrayType(T.LongType())),
])

SEGMENT_START_SCHEMA = T.StructType([
    T.StructField("boot_id", T.LongType()),
    T.StructField("_segment", T.LongType()),
    T.StructField("snapshot_mark", T.LongType()),
    T.StructField("dispatch_marks", T.ArrayType(T.LongType())),
])

_FOLD_COLUMNS = [
    "device_id", "boot_id", "_segment", "tick", "sample_ts",
    "count_1", "count_2", "count_3", "count_total", "send_ok", "link_up",
]


def _coin() -> Column:
    falls = [(F.col(f"prev_{k}") == 1) & (F.col(f"ir_{k}") == 0) for k in BOXES]
    coin = falls[0] | falls[1] | falls[2]
    return F.coalesce(coin, F.lit(False))


def may_fire(scan: DataFrame) -> DataFrame:
    """Mark in a column _wanted the samples on which a trigger could fire, for any marks (see the module notes)."""
    w = Window.partitionBy("boot_id", "_segment").orderBy("tick")
    # A sample without known levels before it counts as a coin.
    begins = F.col("prev_1").isNull()
    flagged = scan.select("*", (_coin() | begins).alias("_coin"), (~F.col("send_ok")).alias("_fail"))

    def lagged(name: str, n: int) -> Column:
        # Unknown (segment start) counts as possibly relevant.
        return F.coalesce(F.lag(name, n).over(w), F.lit(True))

    keep = (
        F.col("_coin")
        | lagged("_coin", 1)
        | lagged("_coin", 2)
        | lagged("_fail", 1)
        | lagged("_fail", 2)
        | lagged("_fail", 3)
        | (F.col("link_up") & ~F.coalesce(F.lag("link_up", 1).over(w), F.lit(False)))
    )
    return flagged.withColumn("_wanted", keep).drop("_coin", "_fail")


def relevant_ticks(scan: DataFrame) -> DataFrame:
    """The samples on which a trigger could fire; ``scan`` may hold the marks of :func:`may_fire` already."""
    marked = scan if "_wanted" in scan.columns else may_fire(scan)
    return marked.where("_wanted").drop("_wanted")


def _snapshot_step(mark: int, total: int, link_up: bool) -> int:
    return total if link_up and total >= mark + EVERY else mark


def _dispatch_step(marks: tuple, counts: tuple, send_ok: bool) -> tuple:
    for k in range(len(BOXES)):
        if counts[k] >= marks[k] + EVERY:
            if send_ok:
                return marks[:k] + (counts[k],) + marks[k + 1:]
            return marks
    return marks


def _segments(batches):
    """Rows of a partition sorted by (boot_id, _segment, tick), grouped per segment as lists."""
    key, rows = None, []
    for batch in batches:
        columns = [batch[c].tolist() for c in _FOLD_COLUMNS]
        for row in zip(*columns):
            if (row[1], row[2]) != key:
                if rows:
                    yield key, rows
                key, rows = (row[1], row[2]), []
            rows.append(row)
    if rows:
        yield key, rows


def _fold_from_all_classes(starts: list, rows: list, step) -> list:
    """Final state of the fold from each start state; equal states are folded once."""
    alive: dict = {}
    for origin, state in enumerate(starts):
        alive.setdefault(state, []).append(origin)
    for row in rows:
        merged: dict = {}
        for state, origins in alive.items():
            merged.setdefault(step(state, row), []).extend(origins)
        alive = merged
    final = [None] * len(starts)
    for state, origins in alive.items():
        for origin in origins:
            final[origin] = state
    return final


def _segment_tables(batches):
    """Step 1: per segment, the marks after it for every class of the marks before it."""
    import pandas as pd

    out = []
    for (boot, segment), rows in _segments(batches):
        # Row layout: device, boot, segment, tick, ts, c1, c2, c3, total, send_ok, link_up.
        first_total = rows[0][8]
        first_counts = (rows[0][5], rows[0][6], rows[0][7])
        if segment == 0:
            # Segment 0 begins at the boot's start, so its only start is all marks at 0.
            snap_starts, disp_starts = [0], [(0, 0, 0)]
        else:
            snap_starts = [first_total - c for c in range(MARK_CLASSES)]
            disp_starts = [tuple(first_counts[k] - cls[k] for k in range(len(BOXES))) for cls in DISPATCH_CLASSES]
        snap = _fold_from_all_classes(snap_starts, rows, lambda m, r: _snapshot_step(m, r[8], r[10]))
        disp = _fold_from_all_classes(disp_starts, rows, lambda m, r: _dispatch_step(m, (r[5], r[6], r[7]), r[9]))
        out.append((boot, segment, first_total, list(first_counts), snap, [m for marks in disp for m in marks]))
        if len(out) >= 1024:
            yield pd.DataFrame(out, columns=SEGMENT_TABLE_SCHEMA.fieldNames())
            out = []
    if out:
        yield pd.DataFrame(out, columns=SEGMENT_TABLE_SCHEMA.fieldNames())


def _carry_marks(batches):
    """Step 2: walk each boot's segment tables in order, from its start marks, to every segment's marks."""
    import pandas as pd

    boot, mark, marks = None, 0, (0, 0, 0)
    for batch in batches:
        out = []
        for b, segment, first_total, first_counts, snap_out, disp_out, start_mark, start_marks in zip(
            batch["boot_id"].tolist(),
            batch["_segment"].tolist(),
            batch["first_total"].tolist(),
            batch["first_counts"].tolist(),
            batch["snapshot_out"].tolist(),
            batch["dispatch_out"].tolist(),
            batch["start_mark"].tolist(),
            batch["start_marks"].tolist(),
        ):
            if b != boot:
                boot = b
                if start_mark is None or start_mark != start_mark:
                    mark, marks = 0, (0, 0, 0)
                else:
                    mark, marks = int(start_mark), tuple(int(m) for m in start_marks)
            # The class of each mark, and the representative mark of that class: equivalent for
            # the whole segment because counts never fall within a boot.
            snap_class = min(first_total - mark, EVERY)
            classes = tuple(min(int(first_counts[k]) - marks[k], EVERY) for k in range(len(BOXES)))
            out.append((b, segment, first_total - snap_class, [int(first_counts[k]) - classes[k] for k in range(len(BOXES))]))
            if segment == 0:
                # Folded from its one start (marks 0), which is the class just found.
                snap_index, disp_index = 0, 0
            else:
                snap_index, disp_index = snap_class, DISPATCH_CLASSES.index(classes)
            mark = int(snap_out[snap_index])
            marks = tuple(int(m) for m in disp_out[3 * disp_index: 3 * disp_index + 3])
        if out:
            yield pd.DataFrame(out, columns=SEGMENT_START_SCHEMA.fieldNames())


def _emit_firings(batches):
    """Step 3: fold every segment from its true marks and emit the dispatches and snapshots."""
    import pandas as pd

    key = None
    mark, marks = 0, [0, 0, 0]
    for batch in batches:
        out = []
        columns = [batch[c].tolist() for c in _FOLD_COLUMNS]
        starts = zip(batch["snapshot_mark"].tolist(), batch["dispatch_marks"].tolist())
        for row, (snap_mark, disp_marks) in zip(zip(*columns), starts):
            dev, b, segment, tick, ts, c1, c2, c3, total, send_ok, link_up = row
            if (b, segment) != key:
                key, mark, marks = (b, segment), int(snap_mark), [int(m) for m in disp_marks]
            counts = (c1, c2, c3)
            for k in range(3):
                if counts[k] >= marks[k] + EVERY:
                    if send_ok:
                        marks[k] = counts[k]
                        out.append((dev, b, tick, ts, "dispatch", k + 1, counts[k], total, c1, c2, c3))
                    break
            if link_up and total >= mark + EVERY:
                mark = total
                out.append((dev, b, tick, ts, "snapshot", None, None, total, c1, c2, c3))
        if out:
            yield pd.DataFrame(out, columns=EVENT_SCHEMA.fieldNames())


def trigger_events(scan: DataFrame, segment_ticks: int | None = None, start: DataFrame | None = None) -> DataFrame:
    """Snapshot and dispatch firings of every boot: kind, box and count per firing.

    ``segment_ticks`` re-cuts the fold's segments (by default those of the sample scan); any
    length gives the same firings. ``start`` resumes boots whose scan starts after a known
    point: one row per boot with boot_id, snapshot_mark and dispatch_marks (three marks), the
    marks in force after that point; other boots start from marks 0.
    """
    return fold_triggers(relevant_ticks(scan), segment_ticks, start)


def fold_triggers(rows: DataFrame, segment_ticks: int | None = None, start: DataFrame | None = None) -> DataFrame:
    """:func:`trigger_events` for a scan that holds at least all samples on which a trigger could fire."""
    if segment_ticks is not None:
        rows = rows.withColumn("_segment", F.floor(F.col("tick") / F.lit(segment_ticks)).cast("long"))
    marks = None
    if start is not None:
        marks = start.select("boot_id", F.col("snapshot_mark").alias("start_mark"), F.col("dispatch_marks").alias("start_marks"))
        # A resumed boot has no segment 0: that number promises a fold from the boot's start.
        resumed = marks.select("boot_id", F.lit(True).alias("_resumed"))
        rows = rows.join(resumed, "boot_id", "left").withColumn(
            "_segment", F.when(F.col("_resumed"), F.col("_segment") + 1).otherwise(F.col("_segment"))
        )
    rows = rows.select(*_FOLD_COLUMNS).repartition("boot_id", "_segment")
    ordered = rows.sortWithinPartitions("boot_id", "_segment", "tick")
    tables = ordered.mapInPandas(_segment_tables, SEGMENT_TABLE_SCHEMA)
    if marks is None:
        tables = tables.select(
            "*", F.lit(None).cast("long").alias("start_mark"), F.lit(None).cast("array<long>").alias("start_marks")
        )
    else:
        tables = tables.join(marks, "boot_id", "left")
    starts = (
        tables.repartition("boot_id").sortWithinPartitions("boot_id", "_segment").mapInPandas(
            _carry_marks, SEGMENT_START_SCHEMA
        )
    )
    started = ordered.join(starts, ["boot_id", "_segment"]).select(*_FOLD_COLUMNS, "snapshot_mark", "dispatch_marks")
    resorted = started.repartition("boot_id", "_segment").sortWithinPartitions("boot_id", "_segment", "tick")
    return resorted.mapInPandas(_emit_firings, EVENT_SCHEMA)


def snapshot_trigger(events: DataFrame) -> DataFrame:
    """Ticks on which a snapshot is reported, with the counts at that tick."""
    return events.where(F.col("kind") == "snapshot").select(
        "device_id", "boot_id", "tick", "count_total", "count_1", "count_2", "count_3"
    )


def dispatch_trigger(events: DataFrame) -> DataFrame:
    """Ticks on which the cart is sent to a box, with that box's count."""
    return events.where(F.col("kind") == "dispatch").select("device_id", "boot_id", "tick", "box", "count")


def attach_dispatch(snapshots: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Cart fields of each snapshot: the box dispatched on the same tick, else 0 and not moving."""
    joined = snapshots.join(dispatches.select("boot_id", "tick", "box"), ["boot_id", "tick"], "left")
    return joined.select(
        "device_id",
        "boot_id",
        "tick",
        F.coalesce(F.col("box"), F.lit(0)).cast("int").alias("cart_position"),
        F.col("box").isNotNull().alias("cart_moving"),
    )


def assemble_snapshots(snapshots: DataFrame, dispatches: DataFrame, weights: DataFrame, stamps: DataFrame) -> DataFrame:
    """The eleven-field record a machine sends for every snapshot firing.

    ``weights`` is the held weight at the snapshot ticks, ``stamps`` the device time of them.
    """
    cart = attach_dispatch(snapshots, dispatches).drop("device_id")
    joined = (
        snapshots.join(cart, ["boot_id", "tick"], "left")
        .join(weights.select("boot_id", "tick", "weight_1"), ["boot_id", "tick"], "left")
        .join(stamps.select("boot_id", "tick", "device_ts"), ["boot_id", "tick"], "left")
    )
    return joined.select(
        "device_id",
        "boot_id",
        "tick",
        F.col("device_ts").alias("ts"),
        "count_total",
        "count_1",
        "count_2",
        "count_3",
        round_to_hundredths(F.coalesce(F.col("weight_1"), F.lit(0.0))).alias("weight_1"),
        F.lit(0.0).alias("weight_2"),
        F.lit(0.0).alias("weight_3"),
        F.lit(0).cast("long").alias("errors"),
        "cart_position",
        "cart_moving",
    )
