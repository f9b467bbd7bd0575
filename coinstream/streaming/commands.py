"""Cart command replies kept current from the command log read as a stream.

A reply depends on every earlier command of the same machine, and commands can arrive hours
after later ones. Sequence numbers are dense per machine (1, 2, 3, ...), so a reply is final
exactly when all lower sequence numbers have arrived. Each machine's state holds the next
expected sequence number, the run flag and the commands that arrived early; every micro-batch
releases the contiguous prefix in order. Replies are therefore emitted once, never retracted,
and in the same form as the batch replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from coinstream.functions.text import strip_unicode_space
from coinstream.operators.commands import START_COMMANDS, STATUS_COMMAND, STOP_COMMAND
from coinstream.sources.tables import read_table_stream
from coinstream.streaming.runner import run_available, stream_paths
from coinstream.tasks import ship_module

ship_module(__name__)

REPLY_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("status_state", T.StringType()),
    T.StructField("active_after", T.BooleanType()),
])

# next expected seq, run flag, and the early commands as parallel lists (kind null = dropped).
STATE_SCHEMA = T.StructType([
    T.StructField("next_seq", T.LongType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("pending_seq", T.ArrayType(T.LongType())),
    T.StructField("pending_kind", T.ArrayType(T.StringType())),
])


def _kind_column():
    command = strip_unicode_space(F.upper(F.col("payload")))
    kind = (
        F.when(command.isNull() | (command == ""), F.lit(None))
        .when(command.isin(*START_COMMANDS), F.lit("start"))
        .when(command == STOP_COMMAND, F.lit("stop"))
        .when(command == STATUS_COMMAND, F.lit("status"))
        .otherwise(F.lit("invalid"))
    )
    return kind.alias("kind")


def _release(key, batches, state):
    import pandas as pd

    (device_id,) = key
    if state.exists:
        next_seq, active, pending_seq, pending_kind = state.get
        pending = dict(zip(pending_seq, pending_kind))
    else:
        next_seq, active, pending = 1, False, {}
    for batch in batches:
        for seq, kind in zip(batch["seq"].tolist(), batch["kind"].tolist()):
            if seq >= next_seq and seq not in pending:
                pending[seq] = kind
    out = []
    while next_seq in pending:
        kind = pending.pop(next_seq)
        if kind is not None:
            state_text = None
            if kind == "start":
                reply, active = "OK", True
            elif kind == "stop":
                reply = "OK" if active else "INFO"
                active = False
            elif kind == "status":
                reply, state_text = "OK", "running" if active else "idle"
            else:
                reply = "ERROR"
            out.append((device_id, next_seq, kind, reply, state_text, active))
        next_seq += 1
    seqs = sorted(pending)
    state.update((next_seq, active, seqs, [pending[s] for s in seqs]))
    if out:
        yield pd.DataFrame(out, columns=REPLY_SCHEMA.fieldNames())


def command_reply_stream(log: DataFrame) -> DataFrame:
    """Replies released in sequence order per machine from a streaming command log."""
    typed = log.select("device_id", "seq", _kind_column())
    return typed.groupBy("device_id").applyInPandasWithState(
        _release, REPLY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def stream_command_replies(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the reply stream over the command log into an exactly-once file sink; returns the sink."""
    checkpoint, output = stream_paths(spark, "command_replies", root)
    replies = command_reply_stream(read_table_stream(spark, root, "cart_commands", max_files_per_trigger))
    run_available(replies.writeStream.format("parquet").option("path", output), checkpoint, "stream_command_replies")
    return spark.read.schema(REPLY_SCHEMA).parquet(output)
