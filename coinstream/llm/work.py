"""Helpers that the text jobs share: reading, stored intermediate tables, filters and code shipped to tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.session import scratch_table as stored
from coinstream.tasks import ship_module


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bit_map(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A map of fixed size with a bit set for every value of a long column, taken modulo ``bits``.

    It is as large for a thousand rows as for a trillion, so it can be broadcast to skip rows early;
    false hits are possible and must fall out in an exact join.
    """
    bit = F.pmod(F.col(column), F.lit(bits))
    cells = df.select(F.floor(bit / 64).alias("cell"), (bit % 64).cast("int").alias("at"))
    masks = cells.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("mask"))
    words = np.zeros(bits // 64, np.int64)
    for row in masks.collect():  # at most bits / 64 rows
        words[row["cell"]] = row["mask"]
    return words.view(np.uint8)


def unpacked(bits: np.ndarray) -> np.ndarray:
    """One boolean for each bit of a map, for quick lookups in a task."""
    return np.unpackbits(bits, bitorder="little").astype(bool)


def rows_in_map(df: DataFrame, column: str, bits: np.ndarray) -> DataFrame:
    """The rows whose long column hits a bit of the map, and so all whose value is in it."""
    shared = df.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = unpacked(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(flags[batch.column(column).to_numpy(zero_copy_only=False) % len(flags)]))

    return df.mapInArrow(keep, df.schema)


ship_module(__name__)

__all__ = ["bit_map", "read", "rows_in_map", "stored", "unpacked"]
