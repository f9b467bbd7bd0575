"""Count, for every set of a group, the other sets of the group that are similar to it.

A group can hold very many sets that are nearly all similar, so no row is made for a pair:

* An item that only one set has takes no part in what two sets share. Without such items, sets that were
  changed in the same place become equal; equal ones of the same full size are counted together.
* The sets left are dealt into blocks of a bounded number of items. Each pair of blocks is a task of its
  own that compares all sets of one with all sets of the other and returns one number for each set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.llm.arrow_text import mix
from coinstream.tasks import ship_module

BLOCK_ITEMS = 1 << 20
CELLS = 1 << 24
COLUMNS = 512

ship_module(__name__)


def _arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.uint64) for v in column]


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for of, items in zip(batch.column("id"), _arrays(batch.column("items"))):
            yield pa.RecordBatch.from_arrays([pa.repeat(of, len(items)), pa.array(items.view(np.int64))], names=["id", "item"])


def _without_lone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the items of no other set; ``kind`` is equal for sets with the same other items and full size."""
    for batch in batches:
        kinds, kept = [], []
        for items, lone in zip(_arrays(batch.column("items")), batch.column("lone")):
            own = items if lone.values is None else np.setdiff1d(items, lone.values.to_numpy().view(np.uint64), assume_unique=True)
            kinds.append(np.array([mix(own).sum(), np.bitwise_xor.reduce(mix(own + np.uint64(1))), len(items)], np.uint64).tobytes())
            kept.append(own.tobytes())
        sizes = pa.array([len(v) // 8 for v in batch.column("items").to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("id"), pa.array(kinds, pa.binary()), sizes, pa.array(kept, pa.binary())],
                                         names=["group", "id", "kind", "size", "items"])


def common_items(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many items each set of ``a`` has in common with each set of ``b``.

    Items of many sets are counted by matrix products over a few hundred items at a time, the others by
    going through the pairs of sets that have them.
    """
    common = np.zeros((len(a), len(b)), np.int32)
    rows_a, rows_b = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (a, b))
    _, item = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    item_a, item_b = item[: len(rows_a)], item[len(rows_a) :]
    n = int(item.max(initial=-1)) + 1
    in_a, in_b = np.bincount(item_a, minlength=n), np.bincount(item_b, minlength=n)
    frequent = in_a * in_b > len(a) * len(b) / 64

    column = np.where(frequent, np.cumsum(frequent) - 1, -1)
    for first in range(0, int(frequent.sum()), COLUMNS):
        sides = []
        for rows, items, sets in ((rows_a, item_a, a), (rows_b, item_b, b)):
            at = column[items] - first
            inside = (column[items] >= 0) & (at >= 0) & (at < COLUMNS)
            side = np.zeros((len(sets), COLUMNS), np.float32)
            side[rows[inside], at[inside]] = 1
            sides.append(side)
        common += (sides[0] @ sides[1].T).astype(np.int32)

    order = np.argsort(item_b, kind="stable")
    starts = np.cumsum(in_b) - in_b
    rare = np.flatnonzero(~frequent[item_a] & (in_b[item_a] > 0))
    met = np.cumsum(in_b[item_a[rare]])
    first = 0
    while first < len(rare):
        before = met[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(met, before + CELLS // 4, "right")))
        chosen = rare[first:last]
        times = in_b[item_a[chosen]]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        np.add.at(common, (np.repeat(rows_a[chosen], times), rows_b[order[np.repeat(starts[item_a[chosen]], times) + nth]]), 1)
        first = last
    return common


def _count(threshold: float):
    def count(key: tuple[pa.Scalar, ...], sets: pa.Table) -> pa.Table:
        """Per kind of set of two blocks, the similar sets of the other block, or of the same one if there is only one."""
        low, high = key[1].as_py(), key[2].as_py()
        block, weight, size = (sets.column(c).to_numpy() for c in ("block", "weight", "size"))
        items, found = _arrays(sets.column("items")), np.zeros(len(block), np.int64)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        step = max(1, CELLS // max(1, len(right)))
        for first in range(0, len(left), step):
            part = left[first : first + step]
            common = common_items([items[i] for i in part], [items[i] for i in right])
            similar = common >= threshold * (size[part][:, None] + size[right][None, :] - common)
            found[part] += similar @ weight[right]
            if low == high:  # a set is no partner of its own
                found[part] -= similar[np.arange(len(part)), first + np.arange(len(part))]
            else:
                found[right] += weight[part] @ similar
        return pa.table({"group": sets.column("group"), "kind": sets.column("kind"), "n": pa.array(found)})

    return count


def lone_items(sets: DataFrame) -> DataFrame:
    """The items (id, item) that are in only one of the sets (id, items)."""
    items = sets.mapInArrow(_items, "id long, item long")
    return items.groupBy("item").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last").select("id", "item")


def count_similar(sets: DataFrame, threshold: float, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per set (id, n_links): how many other sets of its group have at least that Jaccard similarity with it.

    ``sets`` has the columns group (binary), id (a number of its own for each set) and items (binary: different
    64-bit numbers). Every pair of a group counts. The work grows with the square of the number of different
    kinds of sets in a group, the number of rows and the memory of a task do not.
    """
    lone = lone_items(sets.select("id", "items")).groupBy("id").agg(F.collect_list("item").alias("lone"))
    reduced = work.stored(sets.join(lone, "id", "left").select("group", "id", "items", "lone").mapInArrow(
        _without_lone, "group binary, id long, kind binary, size long, items binary"))
    kinds = work.stored(reduced.groupBy("group", "kind").agg(F.count("*").alias("weight"), F.first("size").alias("size"), F.first("items").alias("items")))
    blocks = kinds.groupBy("group").agg(F.ceil((F.sum(F.length("items")) + 1) / (8 * block_items)).alias("blocks"))
    placed = (kinds.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("kind"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "kind", "weight", "size", "items"))
    counted = placed.groupBy("group", "low", "high").applyInArrow(_count(threshold), "group binary, kind binary, n long")
    totals = counted.groupBy("group", "kind").agg(F.sum("n").alias("n_links"))
    return reduced.select("group", "kind", "id").join(totals, ["group", "kind"]).select("id", "n_links")
