"""Read the raw telemetry tables, as batches or as streams, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream; new files added to it arrive as micro-batches.

    The table may be a single Parquet file or a folder of part files; a one-character glob
    class makes the file source accept either form.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
