"""Table sinks: idempotent overwrites and exactly-once appends of job output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.session import scratch_table


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table read back.

    Rerunning a job over the same input writes the same table. Reading the result back cuts the
    lineage, so later steps start from the files rather than recomputing the job.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> None:
    """Append the rows of ``df`` whose keys are not yet in the table at ``path``.

    A Spark write commits all of its files or none, and the anti-join skips rows an earlier
    attempt already committed, so replaying an append after a failure writes nothing twice. Rows with
    equal keys must lie in the same partition: only partitions that ``df`` has rows for are compared.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(keys)
    if table_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path)
        if partition_by:
            fresh = scratch_table(fresh)
            existing = existing.where(in_partitions(fresh, partition_by))
        fresh = fresh.join(existing.select(*keys), keys, "left_anti")
    writer = fresh.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def in_partitions(df: DataFrame, column: str) -> Column:
    """A filter, known before the scan, for the partitions that ``df`` has rows for, such as the days of a batch."""
    values = [row[0] for row in df.select(column).distinct().collect()]
    found = F.col(column).isin([value for value in values if value is not None])
    return found | F.col(column).isNull() if None in values else found


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a committed table exists at ``path``: a success marker, data files or partitions.

    Writes with dynamic partition overwrite commit partition folders without a top-level
    marker, so those count as well; staging and temporary folders do not.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name == "_SUCCESS" or name.endswith(".parquet") or ("=" in name and not name.startswith(".")):
            return True
    return False
