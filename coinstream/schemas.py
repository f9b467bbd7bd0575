"""Declared schemas of the raw telemetry tables and the clean tables built from them.

Reading with a declared schema (never inferring) keeps a job's plan stable when a file is
missing a column or a writer changes a type, and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEVICES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("serial", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("installed_at", T.TimestampNTZType()),
])

BOOTS = T.StructType([
    T.StructField("boot_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("boot_ts", T.TimestampNTZType()),
    T.StructField("firmware", T.StringType()),
])

BEAM_SAMPLES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("boot_id", T.LongType()),
    T.StructField("tick", T.LongType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ir_1", T.IntegerType()),
    T.StructField("ir_2", T.IntegerType()),
    T.StructField("ir_3", T.IntegerType()),
    T.StructField("send_ok", T.BooleanType()),
    T.StructField("link_up", T.BooleanType()),
])

LOAD_CELL_SAMPLES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("boot_id", T.LongType()),
    T.StructField("sample_no", T.LongType()),
    T.StructField("word", T.IntegerType()),
])

SNAPSHOT_PUSHES = T.StructType([
    T.StructField("push_id", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CART_COMMANDS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

WAYPOINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

TRACKS = T.StructType([
    T.StructField("track_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("limit_s", T.IntegerType()),
    T.StructField("waypoints", T.ArrayType(WAYPOINT)),
])

CART_POSES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("track_id", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("yaw", T.DoubleType()),
    T.StructField("vx", T.DoubleType()),
    T.StructField("vy", T.DoubleType()),
])

CART_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("start_seq", T.LongType()),
    T.StructField("first_pose_at", T.TimestampNTZType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

RAW_TABLES = {
    "devices": DEVICES,
    "boots": BOOTS,
    "beam_samples": BEAM_SAMPLES,
    "load_cell_samples": LOAD_CELL_SAMPLES,
    "snapshot_pushes": SNAPSHOT_PUSHES,
    "cart_commands": CART_COMMANDS,
    "tracks": TRACKS,
    "cart_poses": CART_POSES,
    "cart_runs": CART_RUNS,
    "chat_messages": CHAT_MESSAGES,
}

# The clean snapshot table: one row per record kept from the push export.
SNAPSHOTS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("push_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("count_total", T.LongType()),
    T.StructField("count_1", T.LongType()),
    T.StructField("count_2", T.LongType()),
    T.StructField("count_3", T.LongType()),
    T.StructField("weight_1", T.DoubleType()),
    T.StructField("weight_2", T.DoubleType()),
    T.StructField("weight_3", T.DoubleType()),
    T.StructField("errors", T.DoubleType()),
    T.StructField("cart_position", T.IntegerType()),
    T.StructField("cart_moving", T.BooleanType()),
    T.StructField("value_1", T.LongType()),
    T.StructField("value_2", T.LongType()),
    T.StructField("value_3", T.LongType()),
    T.StructField("value_total", T.LongType()),
])

SNAPSHOT_COLUMNS = SNAPSHOTS.fieldNames()
