"""Cart command-log and cart-run jobs, each a function of (spark, root) over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.functions.timefmt import utc_micros
from coinstream.operators import commands as cmd
from coinstream.operators import trajectories as traj
from coinstream.session import input_tag, scratch_table, work_path
from coinstream.sources.sinks import write_table
from coinstream.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cart_commands")


def _poses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cart_poses")


def _tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracks")


# ---- command log ---------------------------------------------------------------------------


def classify_commands(spark: SparkSession, root: str) -> DataFrame:
    """Every logged cart command normalised and matched to start, stop, status or invalid."""
    return cmd.classify_commands(_log(spark, root))


def command_replies(spark: SparkSession, root: str) -> DataFrame:
    """The cart server's reply to every command, replayed per machine in order."""
    return cmd.command_replies(cmd.classify_commands(_log(spark, root)))


def command_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Cart runs implied by the command log."""
    return cmd.command_sessions(cmd.classify_commands(_log(spark, root)))


def fused_commands(spark: SparkSession, root: str) -> DataFrame:
    """Commands that the server rejected because several arrived glued together, taken apart again."""
    return cmd.fused_commands(classify_commands(spark, root))


def command_audit_table(log: DataFrame, classified: DataFrame, replies: DataFrame, sessions: DataFrame) -> DataFrame:
    logged = log.groupBy("device_id").agg(F.countDistinct("seq").alias("logged"))
    kinds = classified.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_kept"),
        *[F.count(F.when(F.col("kind") == k, 1)).alias(n) for k, n in
          [("start", "starts"), ("stop", "stops"), ("status", "statuses"), ("invalid", "invalid")]],
    )
    answered = replies.groupBy("device_id").agg(
        F.count(F.when(F.col("reply") == "ERROR", 1)).alias("errors"),
        F.count(F.when(F.col("reply") == "INFO", 1)).alias("infos"),
    )
    ended = sessions.groupBy("device_id").agg(
        *[F.count(F.when(F.col("end_reason") == r, 1)).alias(r) for r in ("replaced", "stopped", "open")]
    )
    joined = logged.join(kinds, "device_id", "left").join(answered, "device_id", "left").join(ended, "device_id", "left")
    zero = F.lit(0).cast("long")

    def z(name: str):
        return F.coalesce(F.col(name), zero).cast("long").alias(name)

    return joined.select(
        "device_id",
        F.col("logged").cast("long"),
        (F.col("logged") - F.coalesce(F.col("_kept"), zero)).cast("long").alias("dropped"),
        z("starts"), z("stops"), z("statuses"), z("invalid"), z("errors"), z("infos"),
        z("replaced"), z("stopped"), z("open"),
    )


def cart_command_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whole command-log job: classify, reply and sessionise, write the tables, summarise per machine."""
    out = work_path(spark, "commands", input_tag(root))
    log = _log(spark, root)
    classified = cmd.classify_commands(log)
    replies = cmd.command_replies(classified)
    with_replies = write_table(
        classified.join(replies.drop("kind"), ["device_id", "seq"]), f"{out}/classified"
    )
    sessions = write_table(cmd.command_sessions(with_replies), f"{out}/sessions")
    return command_audit_table(
        log, with_replies, with_replies.select("device_id", "seq", "reply"), sessions
    )


# ---- cart service --------------------------------------------------------------------------


def latency_table(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Every start command with the first run it set off and the seconds until that run's first pose."""
    begun = runs.where("first_pose_at is not null").groupBy("device_id", F.col("start_seq").alias("seq")).agg(
        F.min(F.struct("first_pose_at", "run_id")).alias("run"))
    starts = classified.where(F.col("kind") == "start").select("device_id", "seq", "track", "ts")
    latency = (utc_micros(F.col("run.first_pose_at")) - utc_micros(F.col("ts"))) / 1_000_000
    return starts.join(begun, ["device_id", "seq"], "left").select(
        "device_id", "seq", "track", "ts", F.col("run.run_id").alias("run_id"), latency.alias("latency_s"))


def command_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from each start command to the first pose of its run; clocks differ, so some are negative."""
    return latency_table(classify_commands(spark, root), read_table(spark, root, "cart_runs"))


def service_table(latency: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per machine how many start commands were answered, how fast, and how their runs ended."""
    joined = latency.join(outcomes.select("run_id", "outcome"), "run_id", "left")
    ended = lambda *names: F.count(F.when(F.col("outcome").isin(*names), 1))
    return joined.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("starts"), F.count("run_id").alias("answered"),
        F.count(F.when(F.col("run_id").isNull(), 1)).alias("unanswered"),
        F.avg("latency_s").alias("mean_latency_s"), F.max("latency_s").alias("max_latency_s"),
        F.count("outcome").alias("recorded"), ended("lap", "end").alias("finished"),
        ended("timeout").alias("timeouts"), ended("open").alias("open"))


def cart_service_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole cart-service job: writes the report per machine and the start commands that no run answered."""
    out = work_path(spark, "cart_service", input_tag(root))
    latency = scratch_table(command_latency(spark, root))
    write_table(latency.where("run_id is null").drop("run_id", "latency_s"), f"{out}/unanswered")
    return write_table(service_table(latency, run_outcomes(spark, root)), f"{out}/report")


# ---- recorded runs -------------------------------------------------------------------------


def with_track(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded run with its track name, time limit and waypoint count."""
    return traj.with_track(_poses(spark, root), _tracks(spark, root))


def overspeed(spark: SparkSession, root: str) -> DataFrame:
    """Poses faster than 8 m/s."""
    return traj.overspeed(_poses(spark, root))


def _fold(spark: SparkSession, root: str) -> DataFrame:
    return traj.progress_fold(_poses(spark, root), _tracks(spark, root))


def waypoint_progress(spark: SparkSession, root: str) -> DataFrame:
    """The waypoint each pose steers to, before and after advancing."""
    return traj.waypoint_progress(_fold(spark, root))


def tracking_error(spark: SparkSession, root: str) -> DataFrame:
    """Distance to the current target and heading error per pose."""
    return traj.tracking_error(_fold(spark, root))


def detect_stalls(spark: SparkSession, root: str) -> DataFrame:
    """Steps at which a cart stalled near an anchor for more than 120 steps."""
    return traj.detect_stalls(_fold(spark, root))


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How each run ended and at which step."""
    return traj.run_outcomes(_fold(spark, root), _tracks(spark, root))


def run_report_table(fold: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per run its track, outcome and progress, from the stored result of the fold over its poses."""
    per_run = fold.groupBy("run_id").agg(
        F.min("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("poses"),
        F.count(F.when(F.col("stall"), 1)).alias("stalls"),
        F.count(F.when(F.col("speed") > traj.SPEED_LIMIT, 1)).alias("overspeed"),
        F.max_by("target_out", F.col("step")).alias("final_target"),
        F.max("dist").alias("max_distance"),
    )
    outcomes = traj.run_outcomes(fold, tracks).withColumnRenamed("step", "outcome_step")
    named = per_run.join(outcomes, "run_id").join(tracks.select("track_id", "name"), "track_id", "left")
    return named.select(
        "run_id", "device_id", "track_id", F.coalesce("name", F.lit(traj.UNKNOWN_TRACK_NAME)).alias("name"),
        "poses", "outcome", "outcome_step", "stalls", "overspeed", "final_target", "max_distance")


def cart_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole cart-run job: per run its track, outcome, stalls, overspeed and progress, written as a table."""
    out = work_path(spark, "cart_runs", input_tag(root))
    return write_table(run_report_table(scratch_table(_fold(spark, root)), _tracks(spark, root)), out)


def track_leg_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole track job: where on each track carts get stuck, stray or give up, written as a table."""
    out = work_path(spark, "track_legs", input_tag(root))
    return write_table(traj.track_legs(scratch_table(_fold(spark, root)), _tracks(spark, root)), out)


def track_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per track: runs by outcome and the mean time of finished runs."""
    outcomes = run_outcomes(spark, root)
    agg = outcomes.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(n) for o, n in
          [("lap", "laps"), ("end", "ends"), ("timeout", "timeouts"), ("open", "opens")]],
        F.avg(F.when(F.col("outcome").isin("lap", "end"), F.col("elapsed_s"))).alias("mean_elapsed"),
    )
    return agg.select(
        "track_id",
        *[F.col(c).cast("long") for c in ("runs", "laps", "ends", "timeouts", "opens")],
        "mean_elapsed",
    )


# ---- reference SQL -----------------------------------------------------------------------------
# Plain SQL statements of what some of the jobs above return, written for DuckDB over the raw
# tables registered as views under their names. The tests run them next to the Spark jobs.

# White space as Python's str.isspace() sees it: ASCII space, tab and line ends, the information
# separators, next-line, no-break spaces and the other Unicode space separators.
_EDGE_SPACE_RE2 = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_COMMAND_LOG_CTE = f"""
normalized AS (
    SELECT DISTINCT device_id, seq, ts,
           regexp_replace(upper(payload), '^{_EDGE_SPACE_RE2}+|{_EDGE_SPACE_RE2}+$', '', 'g') AS command
    FROM cart_commands
    WHERE payload IS NOT NULL
),
classified AS (
    SELECT device_id, seq, ts, command,
           CASE WHEN command IN ('START_TRACK_1', 'START_TRACK_2', 'START_TRACK_3') THEN 'start'
                WHEN command = 'STOP_SIMULATION' THEN 'stop'
                WHEN command = 'STATUS' THEN 'status'
                ELSE 'invalid' END AS kind,
           CASE command WHEN 'START_TRACK_1' THEN 1 WHEN 'START_TRACK_2' THEN 2
                        WHEN 'START_TRACK_3' THEN 3 END AS track
    FROM normalized
    WHERE command <> ''
),
replayed AS (
    SELECT *, coalesce(last_value(CASE kind WHEN 'start' THEN true WHEN 'stop' THEN false END IGNORE NULLS) OVER (
               PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), false) AS active_before
    FROM classified
),
replies AS (
    SELECT device_id, seq, kind,
           CASE kind WHEN 'start' THEN 'OK' WHEN 'stop' THEN CASE WHEN active_before THEN 'OK' ELSE 'INFO' END
                     WHEN 'status' THEN 'OK' ELSE 'ERROR' END AS reply,
           CASE WHEN kind = 'status' THEN CASE WHEN active_before THEN 'running' ELSE 'idle' END END AS status_state,
           CASE kind WHEN 'start' THEN true WHEN 'stop' THEN false ELSE active_before END AS active_after
    FROM replayed
),
start_stop AS (
    SELECT device_id, seq, ts, kind, track,
           lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts, lead(kind) OVER w AS next_kind
    FROM classified
    WHERE kind IN ('start', 'stop')
    WINDOW w AS (PARTITION BY device_id ORDER BY seq)
),
sessions AS (
    SELECT device_id, seq AS start_seq, track, ts AS start_ts, next_seq AS end_seq, next_ts AS end_ts,
           CASE next_kind WHEN 'start' THEN 'replaced' WHEN 'stop' THEN 'stopped' ELSE 'open' END AS end_reason
    FROM start_stop
    WHERE kind = 'start'
)
"""

CLASSIFIED_COMMANDS_SQL = f"""
WITH {_COMMAND_LOG_CTE}
SELECT * FROM classified
"""

COMMAND_REPLIES_SQL = f"""
WITH {_COMMAND_LOG_CTE}
SELECT * FROM replies
"""

COMMAND_SESSIONS_SQL = f"""
WITH {_COMMAND_LOG_CTE}
SELECT * FROM sessions
"""

COMMAND_AUDIT_SQL = f"""
WITH {_COMMAND_LOG_CTE},
logged AS (
    SELECT device_id, count(DISTINCT seq) AS logged FROM cart_commands GROUP BY device_id
),
kinds AS (
    SELECT device_id, count(*) AS kept,
           count(*) FILTER (WHERE kind = 'start') AS starts, count(*) FILTER (WHERE kind = 'stop') AS stops,
           count(*) FILTER (WHERE kind = 'status') AS statuses, count(*) FILTER (WHERE kind = 'invalid') AS invalid
    FROM classified GROUP BY device_id
),
reply_counts AS (
    SELECT device_id, count(*) FILTER (WHERE reply = 'ERROR') AS errors, count(*) FILTER (WHERE reply = 'INFO') AS infos
    FROM replies GROUP BY device_id
),
session_counts AS (
    SELECT device_id, count(*) FILTER (WHERE end_reason = 'replaced') AS replaced,
           count(*) FILTER (WHERE end_reason = 'stopped') AS stopped,
           count(*) FILTER (WHERE end_reason = 'open') AS open
    FROM sessions GROUP BY device_id
)
SELECT l.device_id, CAST(l.logged AS BIGINT) AS logged,
       CAST(l.logged - coalesce(k.kept, 0) AS BIGINT) AS dropped,
       CAST(coalesce(k.starts, 0) AS BIGINT) AS starts, CAST(coalesce(k.stops, 0) AS BIGINT) AS stops,
       CAST(coalesce(k.statuses, 0) AS BIGINT) AS statuses, CAST(coalesce(k.invalid, 0) AS BIGINT) AS invalid,
       CAST(coalesce(r.errors, 0) AS BIGINT) AS errors, CAST(coalesce(r.infos, 0) AS BIGINT) AS infos,
       CAST(coalesce(s.replaced, 0) AS BIGINT) AS replaced, CAST(coalesce(s.stopped, 0) AS BIGINT) AS stopped,
       CAST(coalesce(s.open, 0) AS BIGINT) AS open
FROM logged l
LEFT JOIN kinds k USING (device_id)
LEFT JOIN reply_counts r USING (device_id)
LEFT JOIN session_counts s USING (device_id)
"""

COMMAND_LATENCY_SQL = f"""
WITH {_COMMAND_LOG_CTE},
first_runs AS (
    SELECT device_id, start_seq, run_id, first_pose_at FROM cart_runs WHERE first_pose_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, start_seq ORDER BY first_pose_at, run_id) = 1
)
SELECT c.device_id, c.seq, c.track, c.ts, r.run_id, (epoch_us(r.first_pose_at) - epoch_us(c.ts)) / 1e6 AS latency_s
FROM classified c LEFT JOIN first_runs r ON r.device_id = c.device_id AND r.start_seq = c.seq
WHERE c.kind = 'start'
"""

OVERSPEED_POSES_SQL = """
SELECT DISTINCT run_id, step, sqrt(vx * vx + vy * vy) AS speed
FROM cart_poses
WHERE sqrt(vx * vx + vy * vy) > 8.0
"""

RUNS_WITH_TRACK_SQL = """
WITH runs AS (
    SELECT run_id, arg_min(device_id, step) AS device_id, arg_min(track_id, step) AS track_id
    FROM cart_poses
    GROUP BY run_id
)
SELECT r.run_id, r.device_id, r.track_id,
       coalesce(t.name, 'Pista Desconocida') AS name,
       coalesce(t.limit_s, 180) AS limit_s,
       CAST(coalesce(len(t.waypoints), 0) AS INTEGER) AS n_points
FROM runs r LEFT JOIN tracks t ON t.track_id = r.track_id
"""
