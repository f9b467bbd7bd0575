"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` puts all rows of a key into one task. One machine or one
boot can hold a third of a table, so the scans here split each key's ordered rows into
segments: the running aggregate is computed inside each segment in parallel, each segment is
summarised, the summaries of earlier segments are carried forward with a small window over
the summaries, and the carry is joined back on (key, segment). Only the big side's single
shuffle on (key, segment) touches every row; the join reuses that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.session import scratch_table

UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``source`` named ``name``.

    kind is 'sum', 'max' or 'last' (last non-null value in order). With ``inclusive`` false the
    current row is left out, so 'last' gives the previous non-null value, like a lag that skips
    gaps.
    """

    name: str
    source: str
    kind: str
    inclusive: bool = True


def _local(spec: Running, frame) -> Column:
    col = F.col(spec.source)
    if spec.kind == "sum":
        return F.sum(col).over(frame)
    if spec.kind == "max":
        return F.max(col).over(frame)
    if spec.kind == "last":
        return F.last(col, ignorenulls=True).over(frame)
    raise ValueError(f"unknown running kind {spec.kind}")


def _segment_total(spec: Running, order_struct: Column) -> Column:
    col = F.col(spec.source)
    if spec.kind == "sum":
        return F.sum(col)
    if spec.kind == "max":
        return F.max(col)
    return F.max_by(col, F.when(col.isNotNull(), order_struct))


def _carried(spec: Running, frame) -> Column:
    col = F.col(f"_seg_{spec.name}")
    if spec.kind == "sum":
        return F.sum(col).over(frame)
    if spec.kind == "max":
        return F.max(col).over(frame)
    return F.last(col, ignorenulls=True).over(frame)


def _combine(spec: Running) -> Column:
    local = F.col(f"_loc_{spec.name}")
    carry = F.col(f"_car_{spec.name}")
    if spec.kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if spec.kind == "max":
        return F.greatest(carry, local)
    return F.coalesce(local, carry)


def segmented_running(
    df: DataFrame,
    keys: list[str],
    segment: Column,
    order: list[str | Column],
    specs: list[Running],
    last_key: Column | None = None,
) -> DataFrame:
    """Add running aggregates per key in ``order``, computed segment by segment.

    ``segment`` must be a deterministic expression that does not decrease along ``order``
    within a key (for example ``tick div 65536`` or the hour of a timestamp). Rows are
    exchanged once on (keys, segment). ``last_key`` is a column whose maximum marks the last
    row in ``order``; it defaults to the struct of ``order`` and must be given for a
    descending order.
    """
    seg_keys = [*keys, "_segment"]
    staged = df.withColumn("_segment", segment).repartition(*[F.col(k) for k in seg_keys])
    w_local = Window.partitionBy(*seg_keys).orderBy(*order)
    inclusive = w_local.rowsBetween(UNBOUNDED, 0)
    exclusive = w_local.rowsBetween(UNBOUNDED, -1)
    local = staged.select(
        "*",
        *[_local(s, inclusive if s.inclusive else exclusive).alias(f"_loc_{s.name}") for s in specs],
    )
    order_struct = last_key if last_key is not None else F.struct(*order)
    summary = local.groupBy(*seg_keys).agg(
        *[_segment_total(s, order_struct).alias(f"_seg_{s.name}") for s in specs]
    )
    before = Window.partitionBy(*keys).orderBy("_segment").rowsBetween(UNBOUNDED, -1)
    carry = summary.select(*seg_keys, *[_carried(s, before).alias(f"_car_{s.name}") for s in specs])
    joined = local.join(carry, seg_keys, "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        "_segment",
        *[_combine(s).alias(s.name) for s in specs],
    )
    return out


def number_rows(df: DataFrame, keys: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Number each key's rows from 1 in ``order`` (which must be unique within a key).

    The rows are range-partitioned on (keys, order), so the sampled range boundaries cut even a
    single dominant key into many partitions. Each partition numbers its rows in sorted order;
    a small per-(key, partition) count table, carried forward per key, supplies the offset of
    every partition. Rows and counts read the same stored table: range boundaries are sampled
    anew for every exchange, so two plans of it would not agree on who numbers which row.
    """
    sort_cols = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = scratch_table(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), 33))
    )
    counts = ranged.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(UNBOUNDED, -1)
    offsets = counts.select(
        *keys, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    joined = ranged.join(offsets, [*keys, "_part"])
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.col("_rid") - F.col("_first") + F.lit(1)).alias(name),
    )
