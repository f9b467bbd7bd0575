"""Cart command log: classify commands, replay the server's replies and derive run sessions.

The cart server keeps one flag per machine: a run is active after a start and idle after a
stop; status and invalid commands leave it alone. The flag after a command is therefore the
last start-or-stop at or before it, which is a running 'last value' scan rather than a fold, and
it is computed segment by segment so one chatty machine does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.functions.text import SPACE_CLASS, strip_unicode_space
from coinstream.operators.scan import Running, segmented_running

# Exact commands the cart server accepts, after upper-casing and trimming white space.
START_COMMANDS = {"START_TRACK_1": 1, "START_TRACK_2": 2, "START_TRACK_3": 3}
STOP_COMMAND = "STOP_SIMULATION"
STATUS_COMMAND = "STATUS"

SEQ_SEGMENT = 1 << 16


def _seq_segment(descending: bool = False):
    seg = F.floor(F.col("seq") / F.lit(SEQ_SEGMENT)).cast("long")
    return -seg if descending else seg


def classify_commands(log: DataFrame) -> DataFrame:
    """One row per (device_id, seq): the normalised command, its kind and the track it starts.

    Blank and null payloads are dropped; anything that is not exactly a known command after
    upper-casing and trimming is 'invalid'.
    """
    unique = log.dropDuplicates(["device_id", "seq"])
    command = strip_unicode_space(F.upper(F.col("payload")))
    track = F.coalesce(*[F.when(command == name, F.lit(t)) for name, t in START_COMMANDS.items()])
    kind = (
        F.when(track.isNotNull(), F.lit("start"))
        .when(command == STOP_COMMAND, F.lit("stop"))
        .when(command == STATUS_COMMAND, F.lit("status"))
        .otherwise(F.lit("invalid"))
    )
    typed = unique.select("device_id", "seq", "ts", command.alias("command"), kind.alias("kind"), track.cast("int").alias("track"))
    return typed.where(F.col("command").isNotNull() & (F.col("command") != ""))


def fused_commands(commands: DataFrame) -> DataFrame:
    """The valid commands in invalid ones that consist of nothing else, and which starts were lost thereby.

    No valid command begins another, so there is one way to take a text apart. A start is lost unless
    a later start or stop in the same text would have ended its run at once.
    """
    known = "|".join([*START_COMMANDS, STOP_COMMAND, STATUS_COMMAND])
    fused = commands.where((F.col("kind") == "invalid") & F.col("command").rlike(f"^(?:(?:{known}){SPACE_CLASS}*){{2,}}$"))
    parts = fused.select("device_id", "seq", "ts", F.regexp_extract_all("command", F.lit(f"({known})"), F.lit(1)).alias("parts"))
    rows = parts.select("device_id", "seq", "ts", "parts", F.posexplode("parts").alias("at", "payload"))
    last = F.forall(F.slice("parts", F.col("at") + 2, F.size("parts")), lambda later: later == STATUS_COMMAND)
    track = F.coalesce(*[F.when(F.col("payload") == name, F.lit(t)) for name, t in START_COMMANDS.items()])
    kind = F.when(track.isNotNull(), "start").when(F.col("payload") == STOP_COMMAND, "stop").otherwise("status")
    return rows.select(
        "device_id", "seq", (F.col("at") + 1).alias("part"), "ts", F.col("payload").alias("command"), kind.alias("kind"),
        track.cast("int").alias("track"), (track.isNotNull() & last).alias("lost_run"))


def command_replies(commands: DataFrame) -> DataFrame:
    """The server's reply to each classified command and whether a run is active afterwards."""
    flagged = commands.withColumn(
        "_sets", F.when(F.col("kind") == "start", F.lit(True)).when(F.col("kind") == "stop", F.lit(False))
    )
    scanned = segmented_running(
        flagged,
        ["device_id"],
        _seq_segment(),
        ["seq"],
        [Running("_before", "_sets", "last", inclusive=False), Running("_after", "_sets", "last")],
    )
    before = F.coalesce(F.col("_before"), F.lit(False))
    reply = (
        F.when(F.col("kind") == "start", F.lit("OK"))
        .when(F.col("kind") == "stop", F.when(before, F.lit("OK")).otherwise(F.lit("INFO")))
        .when(F.col("kind") == "status", F.lit("OK"))
        .otherwise(F.lit("ERROR"))
    )
    status_state = F.when(F.col("kind") == "status", F.when(before, F.lit("running")).otherwise(F.lit("idle")))
    return scanned.select(
        "device_id",
        "seq",
        "kind",
        reply.alias("reply"),
        status_state.alias("status_state"),
        F.coalesce(F.col("_after"), F.lit(False)).alias("active_after"),
    )


def command_sessions(commands: DataFrame) -> DataFrame:
    """One session per start: ended by the next start (replaced) or stop (stopped), else open.

    The next start-or-stop after each start is a 'last value' scan in descending seq order.
    """
    moves = commands.where(F.col("kind").isin("start", "stop")).select(
        "device_id", "seq", "ts", "kind", "track", F.struct("seq", "ts", "kind").alias("_move")
    )
    scanned = segmented_running(
        moves,
        ["device_id"],
        _seq_segment(descending=True),
        [F.col("seq").desc()],
        [Running("_next", "_move", "last", inclusive=False)],
        last_key=-F.col("seq"),
    )
    starts = scanned.where(F.col("kind") == "start")
    reason = (
        F.when(F.col("_next").isNull(), F.lit("open"))
        .when(F.col("_next.kind") == "start", F.lit("replaced"))
        .otherwise(F.lit("stopped"))
    )
    return starts.select(
        "device_id",
        F.col("seq").alias("start_seq"),
        "track",
        F.col("ts").alias("start_ts"),
        F.col("_next.seq").alias("end_seq"),
        F.col("_next.ts").alias("end_ts"),
        reason.alias("end_reason"),
    )
