"""Snapshot pushes as a stream: continuous ingest and always-current headline figures.

Pushes arrive in any order, repeated and hours late. The streams keep no state in memory. Repeated
rows of a push are copies and so were received at the same time: a batch is compared only with what is
stored for its own days, however long the stream has run. The figures per machine are sums and
maxima that can be merged in any order, so they equal the batch job's, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.operators.cleaning import typed_records, value_columns
from coinstream.session import scratch_table
from coinstream.sources.sinks import append_new, in_partitions, table_exists, write_table
from coinstream.sources.snapshot_export import classify_body, extract_records, unique_pushes
from coinstream.sources.tables import read_table_stream
from coinstream.streaming.runner import run_batches, stream_paths

INGEST_COLUMNS = [
    "device_id", "push_id", "position", "ts", "count_total", "count_1", "count_2", "count_3",
    "weight_1", "weight_2", "weight_3", "errors", "cart_position", "cart_moving",
    "value_1", "value_2", "value_3", "value_total",
]


def new_pushes(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The pushes of a batch that no other batch had, each once; their keys are added to the table at ``path``.

    Keys carry the number of their batch, so a batch that is repeated after a failure finds its pushes new again.
    """
    spark = batch.sparkSession
    pushes = scratch_table(unique_pushes(batch).withColumn("day", F.to_date("received_at")))
    if table_exists(spark, path):
        seen = spark.read.schema("push_id string, batch_id long, day date").parquet(path).where(in_partitions(pushes, "day"))
        pushes = pushes.join(seen.where(F.col("batch_id") != batch_id), ["day", "push_id"], "left_anti")
    pushes.select("push_id", F.lit(batch_id).cast("long").alias("batch_id"), "day").write.mode("append").partitionBy("day").parquet(path)
    return pushes.drop("day")


def kpi_aggregates(records: DataFrame) -> DataFrame:
    """Order-free per-device aggregates from which the headline figures follow.

    Dated and all records are aggregated separately; which set counts depends on whether the
    device ever sends the time field, which is only known once all its records are in.
    """
    dated = F.col("ts").isNotNull()
    last = F.struct("ts", "push_id", "position", "errors")
    counts = ("count_total", "count_1", "count_2", "count_3")
    return records.groupBy("device_id").agg(
        F.max("has_time_key").alias("sends_time"),
        F.count(F.when(dated, 1)).alias("dated_records"),
        F.count(F.lit(1)).alias("all_records"),
        *[F.max(F.when(dated, F.col(c))).alias(f"dated_{c}") for c in counts],
        *[F.max(c).alias(f"all_{c}") for c in counts],
        F.max(F.when(dated, last)).alias("dated_last"),
        F.max(last).alias("all_last"),
    )


def merged_aggregates(parts: DataFrame) -> DataFrame:
    """One row per device from any number of :func:`kpi_aggregates` over different records."""
    return parts.groupBy("device_id").agg(*[
        (F.sum(c) if c.endswith("_records") else F.max(c)).alias(c) for c in parts.columns if c != "device_id"])


def kpis_from_aggregates(aggs: DataFrame) -> DataFrame:
    """The headline figures per device from :func:`kpi_aggregates`."""

    def pick(name: str):
        return F.when(F.col("sends_time"), F.col(f"dated_{name}")).otherwise(F.col(f"all_{name}"))

    records = F.when(F.col("sends_time"), F.col("dated_records")).otherwise(F.col("all_records"))
    counts = {f"count_{box}": pick(f"count_{box}") for box in (1, 2, 3)}
    return aggs.where(records > 0).withColumns(counts).select(
        "device_id",
        records.cast("long").alias("records"),
        pick("count_total").alias("count_total"),
        value_columns()[-1],
        pick("last")["errors"].alias("errors"),
    )


def stream_kpis(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each machine's headline figures current from the push stream; returns the table of figures.

    Two tables of aggregates are written in turn: a batch adds its pushes to what the batch before left,
    so a batch that is repeated after a failure starts from the same figures again.
    """
    checkpoint, output = stream_paths(spark, "machine_figures", root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = kpi_aggregates(typed_records(extract_records(new_pushes(batch, batch_id, f"{output}/seen"), unique=True)))
        before = f"{output}/aggregates_{(batch_id - 1) % 2}"
        if batch_id and table_exists(session, before):
            fresh = merged_aggregates(session.read.schema(fresh.schema).parquet(before).unionByName(fresh))
        merged = write_table(fresh, f"{output}/aggregates_{batch_id % 2}")
        kpis_from_aggregates(merged).write.mode("overwrite").parquet(f"{output}/figures")

    run_batches(read_table_stream(spark, root, "snapshot_pushes", max_files_per_trigger), publish, checkpoint, "stream_kpis")
    return spark.read.parquet(f"{output}/figures")


def snapshot_ingest_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest pushes continuously into the date-partitioned clean table, each record exactly once.

    Records without a parsed time are dropped (the keep-all rule for devices that never send a
    time cannot be decided incrementally). Pushes yielding no record go to a quarantine table.
    Appends skip keys already in the table, so a replayed micro-batch writes nothing twice.
    """
    checkpoint, output = stream_paths(spark, "clean_snapshots", root)

    def ingest(arrived: DataFrame, batch_id: int) -> None:
        batch = scratch_table(new_pushes(arrived, batch_id, f"{output}/seen"))
        records = typed_records(extract_records(batch, unique=True))
        clean = records.where(F.col("ts").isNotNull()).select(
            *[c for c in INGEST_COLUMNS if not c.startswith("value_")], *value_columns()
        )
        append_new(clean.withColumn("date", F.to_date("ts")), f"{output}/clean", ["push_id", "position"], "date")
        has_records = extract_records(batch, unique=True).select("push_id").distinct()
        empty = batch.join(has_records, "push_id", "left_anti").select(
            "device_id", "push_id", "received_at", classify_body(F.col("body")).alias("kind"), F.to_date("received_at").alias("day")
        )
        append_new(empty, f"{output}/quarantine", ["push_id"], "day")

    run_batches(read_table_stream(spark, root, "snapshot_pushes", max_files_per_trigger), ingest, checkpoint, "snapshot_ingest_stream")
    path = f"{output}/clean"
    if not table_exists(spark, path):
        return spark.createDataFrame([], records_schema(spark, root))
    return spark.read.parquet(path).select(*INGEST_COLUMNS)


def records_schema(spark: SparkSession, root: str):
    from coinstream.sources.tables import read_table

    empty = read_table(spark, root, "snapshot_pushes").limit(0)
    return typed_records(extract_records(empty)).select(
        *[c for c in INGEST_COLUMNS if not c.startswith("value_")], *value_columns()
    ).schema
