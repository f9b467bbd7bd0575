"""Recorded cart runs: track lookup, speed limit, waypoint progress, stalls and run outcomes.

The progress rules of the cart simulator are applied to recorded pose logs, one run at a time
in step order. Waypoint progress and stall detection are ordered folds (each step depends on
the previous step's target, anchor and counter), so poses are hash-partitioned by run, sorted
by step and folded in Arrow batches with constant memory. Everything that does not need the
fold (track lookup, speeds, outcomes, summaries) stays in Spark expressions and aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinstream.tasks import ship_module

ship_module(__name__)

ADVANCE_RADIUS = 1.5
STALL_RADIUS = 0.1
STALL_STEPS = 120
FINISH_RADIUS = 2.0
SPEED_LIMIT = 8.0
# Tracks without a final return to the start: their runs can end at the last waypoint.
OPEN_TRACKS = (2, 3)
# Defaults for a run whose track is missing from the track table.
UNKNOWN_TRACK_NAME = "Pista Desconocida"
UNKNOWN_TRACK_LIMIT_S = 180


def unique_poses(poses: DataFrame) -> DataFrame:
    """One row per (run_id, step); repeated rows are copies."""
    return poses.dropDuplicates(["run_id", "step"])


def with_track(poses: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per run: machine and track of its first step, with track name, time limit and point count."""
    runs = unique_poses(poses).groupBy("run_id").agg(
        F.min_by(F.struct("device_id", "track_id"), F.col("step")).alias("first")
    )
    dim = tracks.select("track_id", "name", "limit_s", F.size("waypoints").cast("int").alias("n_points"))
    joined = runs.select("run_id", F.col("first.device_id").alias("device_id"), F.col("first.track_id").alias("track_id")).join(
        dim, "track_id", "left"
    )
    return joined.select(
        "run_id",
        "device_id",
        "track_id",
        F.coalesce(F.col("name"), F.lit(UNKNOWN_TRACK_NAME)).alias("name"),
        F.coalesce(F.col("limit_s"), F.lit(UNKNOWN_TRACK_LIMIT_S)).cast("int").alias("limit_s"),
        F.coalesce(F.col("n_points"), F.lit(0)).cast("int").alias("n_points"),
    )


def overspeed(poses: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Poses whose planar speed is strictly above the limit."""
    speed = F.hypot(F.col("vx"), F.col("vy"))
    return unique_poses(poses).select("run_id", "step", speed.alias("speed")).where(F.col("speed") > F.lit(limit))


#: Columns of a pose that the fold passes on, so that nothing needs to be joined back to the poses.
CARRIED = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("track_id", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])
FOLD_SCHEMA = T.StructType([
    *CARRIED.fields,
    T.StructField("target_in", T.IntegerType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("target_out", T.IntegerType()),
    T.StructField("heading_error", T.DoubleType()),
    T.StructField("stall", T.BooleanType()),
])


def _wrap(angle: float) -> float:
    """The same direction between -pi and pi, reduced by a turn while beyond; an infinite or missing angle has none."""
    if not math.isfinite(angle):
        return math.nan
    if abs(angle) > 100 * math.tau:
        angle = math.remainder(angle, math.tau)
    while angle > math.pi:
        angle -= math.tau
    while angle < -math.pi:
        angle += math.tau
    return angle


def _make_fold():
    """The per-partition fold over poses sorted by (run_id, step); a run's first row has its waypoints."""

    def fold(batches):
        import pandas as pd

        run = None
        target = 0
        anchor = (0.0, 0.0)
        counter = 0
        points = None
        for batch in batches:
            out = []
            for run_id, waypoints, x, y, yaw in zip(
                batch["run_id"].tolist(),
                batch["waypoints"].tolist(),
                batch["x"].tolist(),
                batch["y"].tolist(),
                batch["yaw"].tolist(),
            ):
                if run_id != run:
                    run, target, anchor, counter = run_id, 0, (0.0, 0.0), 0
                    points = None if waypoints is None else [(p["x"], p["y"]) for p in waypoints]
                if math.hypot(x - anchor[0], y - anchor[1]) < STALL_RADIUS:
                    counter += 1
                else:
                    counter = 0
                    anchor = (x, y)
                stall = counter > STALL_STEPS
                if stall:
                    counter = 0
                if points:
                    target_in = target
                    tx, ty = points[target_in]
                    dist = math.hypot(tx - x, ty - y)
                    if dist < ADVANCE_RADIUS and target_in < len(points) - 1:
                        target = target_in + 1
                    nx, ny = points[target]
                    heading = _wrap(math.atan2(ny - y, nx - x) - yaw)
                    out.append((target_in, dist, target, heading, stall))
                else:
                    out.append((None, None, None, None, stall))
            folded = pd.DataFrame(out, columns=FOLD_SCHEMA.fieldNames()[len(CARRIED) :])
            yield pd.concat([batch[CARRIED.fieldNames()].reset_index(drop=True), folded], axis=1)

    return fold


def progress_fold(poses: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per pose: waypoint progress, distance and heading error (known tracks only), stall flag and the pose itself.

    A run's machine and track are those of its first step.
    """
    unique = unique_poses(poses)
    begun = unique.groupBy("run_id").agg(F.min_by(F.struct("device_id", "track_id", "step"), F.col("step")).alias("first"))
    lines = begun.select("run_id", "first.device_id", "first.track_id", F.col("first.step").alias("_begin")).join(
        tracks.select("track_id", "waypoints"), "track_id", "left")
    rows = unique.drop("device_id", "track_id").withColumn("speed", F.hypot("vx", "vy")).join(lines, "run_id").select(
        *CARRIED.fieldNames(), F.when(F.col("step") == F.col("_begin"), F.col("waypoints")).alias("waypoints"), "yaw")
    ordered = rows.repartition("run_id").sortWithinPartitions("run_id", "step")
    return ordered.mapInPandas(_make_fold(), FOLD_SCHEMA)


def waypoint_progress(fold: DataFrame) -> DataFrame:
    return fold.where(F.col("target_in").isNotNull()).select("run_id", "step", "target_in", "dist", "target_out")


def tracking_error(fold: DataFrame) -> DataFrame:
    return fold.where(F.col("target_in").isNotNull()).select(
        "run_id", "step", F.col("dist").alias("distance"), "heading_error"
    )


def detect_stalls(fold: DataFrame) -> DataFrame:
    return fold.where("stall").select("run_id", "step", "x", "y")


def _ends(tracks: DataFrame) -> DataFrame:
    """Per track its time limit, number of waypoints, and first and last waypoint."""
    first, last = F.get("waypoints", F.lit(0)), F.try_element_at("waypoints", F.lit(-1))
    return tracks.select("track_id", "limit_s", F.size("waypoints").alias("_points"), first.alias("_first"), last.alias("_last"))


def run_outcomes(fold: DataFrame, tracks: DataFrame) -> DataFrame:
    """How each run ended (timeout, lap, end or open) and at which step, checked per pose in order."""
    near = lambda point: F.hypot(F.col("x") - F.col(f"{point}.x"), F.col("y") - F.col(f"{point}.y")) < F.lit(FINISH_RADIUS)
    points = F.coalesce("_points", F.lit(0))
    outcome = (
        F.when(F.col("elapsed_s") > F.coalesce("limit_s", F.lit(UNKNOWN_TRACK_LIMIT_S)), F.lit("timeout"))
        .when((F.col("target_out") >= points - 2) & near("_first"), F.lit("lap"))
        .when(F.col("track_id").isin(*OPEN_TRACKS) & (F.col("target_out") >= points - 1) & near("_last"), F.lit("end"))
    )
    ended = F.when(outcome.isNotNull(), F.struct("step", outcome.alias("outcome"), "elapsed_s"))
    runs = fold.join(_ends(tracks), "track_id", "left").groupBy("run_id").agg(F.min("track_id").alias("track_id"), F.min(ended).alias("o"))
    return runs.select(
        "run_id", "track_id", F.coalesce(F.col("o.outcome"), F.lit("open")).alias("outcome"), F.col("o.step").alias("step"),
        F.col("o.elapsed_s").alias("elapsed_s"))


def distance_to_line(points: Column) -> Column:
    """Distance from a pose (x, y) to the nearest point of the line that joins ``points`` in order."""

    def to_stretch(a: Column, b: Column) -> Column:
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        along = ((F.col("x") - a["x"]) * dx + (F.col("y") - a["y"]) * dy) / F.nullif(dx * dx + dy * dy, F.lit(0.0))
        at = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
        return F.hypot(F.col("x") - a["x"] - at * dx, F.col("y") - a["y"] - at * dy)

    # The last point closes the shifted list, so a track of one point has a line too.
    ends = F.concat(F.slice(points, 2, F.greatest(F.size(points), F.lit(1))), F.slice(points, -1, 1))
    return F.array_min(F.zip_with(points, ends, to_stretch))


def track_legs(fold: DataFrame, tracks: DataFrame) -> DataFrame:
    """How runs on known tracks fare on each leg, the stretch on which a cart steers to one waypoint."""
    known = fold.where("target_in is not null").join(tracks.select("track_id", "waypoints"), "track_id")
    on_leg = known.groupBy("run_id", "track_id", F.col("target_out").alias("leg")).agg(
        F.min(F.struct("step", "elapsed_s")).alias("first"),
        F.max(F.struct("step", "elapsed_s")).alias("last"),
        F.count(F.when(F.col("stall"), 1)).alias("stalls"),
        F.count(F.when(F.col("speed") > SPEED_LIMIT, 1)).alias("overspeed"),
        F.max(distance_to_line(F.col("waypoints"))).alias("max_off"),
    )
    given_up = run_outcomes(fold, tracks).where(F.col("outcome").isin("timeout", "open")).select("run_id")
    final = on_leg.groupBy("run_id").agg(F.max_by("leg", "last.step").alias("leg")).join(given_up, "run_id").withColumn("lost", F.lit(1))
    return on_leg.join(final, ["run_id", "leg"], "left").groupBy("track_id", "leg").agg(
        F.count(F.lit(1)).alias("runs"), F.count("lost").alias("lost"),
        F.avg(F.col("last.elapsed_s") - F.col("first.elapsed_s")).alias("mean_s"),
        F.sum("stalls").alias("stalls"), F.sum("overspeed").alias("overspeed"), F.max("max_off").alias("max_off"))
