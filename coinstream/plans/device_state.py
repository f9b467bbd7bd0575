"""Upsert batches of snapshot pushes into a current-state table per machine.

Two tables live under the job's folder:

* ``records``: every typed record ever merged, keyed by (push_id, position) and partitioned by
  a hash bucket of device_id. A merge appends only keys not yet present, so merging a batch
  again adds nothing.
* ``device_state``: one row per machine, partitioned by the same bucket. A merge recomputes
  the machines of the buckets it touched from their stored records and overwrites exactly those
  bucket partitions (dynamic partition overwrite).

Because state is always recomputed from the record store, batch order does not matter, a
repeated batch changes nothing, and a merge that fails half-way is repaired by merging the same
batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.operators.cleaning import typed_records, value_columns
from coinstream.session import input_tag, work_path
from coinstream.sources.sinks import append_new, table_exists
from coinstream.sources.snapshot_export import extract_records
from coinstream.sources.tables import read_table

STATE_BUCKETS = 64
STATE_COLUMNS = [
    "device_id", "records", "last_ts", "last_push_id", "count_total", "count_1", "count_2", "count_3",
    "value_total", "errors", "cart_position", "cart_moving",
]


def _bucket():
    return F.pmod(F.xxhash64("device_id"), F.lit(STATE_BUCKETS)).cast("int")


def state_from_records(records: DataFrame) -> DataFrame:
    """Current state per device from its typed records, keeping records as the ingest job does."""
    sends_time = records.groupBy("device_id").agg(F.bool_or("has_time_key").alias("_sends_time"))
    kept = records.join(sends_time, "device_id").where(F.col("ts").isNotNull() | ~F.col("_sends_time"))
    last = F.struct("ts", "push_id", "position")
    agg = kept.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max_by(F.struct("ts", "push_id", "errors", "cart_position", "cart_moving"), last).alias("_last"),
        *[F.max(c).alias(c) for c in ("count_total", "count_1", "count_2", "count_3")],
    )
    return agg.select(
        "device_id",
        "records",
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.push_id").alias("last_push_id"),
        "count_total",
        "count_1",
        "count_2",
        "count_3",
        value_columns()[-1],
        F.col("_last.errors").alias("errors"),
        F.col("_last.cart_position").alias("cart_position"),
        F.col("_last.cart_moving").alias("cart_moving"),
    )


def merge_batch(pushes: DataFrame, folder: str) -> None:
    """Merge one batch of raw push rows into the record store and the device-state table."""
    spark = pushes.sparkSession
    records = typed_records(extract_records(pushes)).withColumn("bucket", _bucket())
    store, state = f"{folder}/records", f"{folder}/device_state"
    append_new(records, store, ["push_id", "position"], partition_by="bucket")
    buckets = [r["bucket"] for r in records.select("bucket").distinct().collect()]
    if not buckets:
        return
    stored = spark.read.parquet(store).where(F.col("bucket").isin(buckets))
    fresh = state_from_records(stored).withColumn("bucket", _bucket())
    # A row without a device for each touched bucket replaces it even when no machine is left in it.
    markers = spark.createDataFrame([(b,) for b in buckets], "bucket int")
    fresh.unionByName(markers, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(state)


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/device_state"
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no device state has been merged into {folder} yet")
    return spark.read.parquet(path).where("device_id is not null").select(*STATE_COLUMNS)


def merge_device_state(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Merge the push export in ``batches`` slices of arrival time and return the state table.

    Slice boundaries are approximate quantiles of received_at, so each merge sees a similar
    share of the export, as a scheduled job consuming newly arrived pushes would.
    """
    folder = work_path(spark, "device_state", input_tag(root))
    pushes = read_table(spark, root, "snapshot_pushes").withColumn("_t", F.unix_micros("received_at"))
    cuts = pushes.approxQuantile("_t", [i / batches for i in range(1, batches)], 0.001)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = pushes
        if lo is not None:
            part = part.where(F.col("_t") >= F.lit(int(lo)))
        if hi is not None:
            part = part.where(F.col("_t") < F.lit(int(hi)))
        merge_batch(part.drop("_t"), folder)
    return read_state(spark, folder)
