"""Spread documents over shards through a fixed number of virtual slots.

A document's slot is a hash of its doc_id and never changes. A small table maps slots to shards; it
is versioned, and rebalancing edits it: shards that hold too many bytes hand over whole slots, so
growth or a new shard moves few documents, and a reader of an older version still finds its rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.session import input_tag, work_path
from coinstream.sources.sinks import table_exists

SLOTS = 8192
SHARDS = 40
ROW_BYTES = 16  # what a row takes besides its text
TOLERANCE = 0.01  # of a shard's fair share; smaller differences are not worth moving documents for


def virtual_slot() -> Column:
    """The fixed slot of a document; one without doc_id is placed by its text."""
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(SLOTS)).cast("int")


def row_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def slot_loads(documents: DataFrame) -> list[int]:
    """Bytes in each slot; one number per slot reaches the driver, whatever the number of documents."""
    loads = [0] * SLOTS
    for row in documents.groupBy(virtual_slot().alias("slot")).agg(F.sum(row_size()).alias("bytes")).collect():
        loads[row["slot"]] = row["bytes"]
    return loads


def rebalance(loads: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """The shard of each slot: ``current`` with as few edits as even out the shards.

    Slots without a shard, or with one that no longer exists, go to the lightest shard, largest
    first. Then the heaviest shard that can hands slots to the lightest, while their gap is above the
    tolerance and a slot would narrow it.
    """
    owner = [-1 if current is None or current[slot] >= shards else current[slot] for slot in range(len(loads))]
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    total = [0] * shards
    for slot, shard in enumerate(owner):
        if shard >= 0:
            held[shard].append((loads[slot], slot))
            total[shard] += loads[slot]
    lightest = [(size, shard) for shard, size in enumerate(total)]
    heapq.heapify(lightest)
    for load, slot in sorted(((loads[s], s) for s, shard in enumerate(owner) if shard < 0), reverse=True):
        size, shard = heapq.heappop(lightest)
        owner[slot], total[shard] = shard, size + load
        held[shard].append((load, slot))
        heapq.heappush(lightest, (size + load, shard))
    while True:
        light = min(range(shards), key=total.__getitem__)
        for heavy in sorted(range(shards), key=total.__getitem__, reverse=True):
            gap = total[heavy] - total[light]
            if gap <= TOLERANCE * sum(total) / shards:
                return owner
            # A shard that is heavy through one large slot has nothing to give; the next one may.
            if moves := [(abs(gap - 2 * load), load, slot) for load, slot in held[heavy] if 0 < load < gap]:
                break
        else:
            return owner
        _, load, slot = min(moves)
        held[heavy].remove((load, slot))
        held[light].append((load, slot))
        owner[slot] = light
        total[heavy], total[light] = total[heavy] - load, total[light] + load


def read_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int] | None]:
    """A version of the stored map, the latest by default: its number and each slot's shard (0, None if there is none)."""
    if not table_exists(spark, path):
        return 0, None
    table = spark.read.schema("slot int, shard int, version int").parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    owner = [0] * SLOTS
    for row in table.where(F.col("version") == version).collect():  # one row per slot
        owner[row["slot"]] = row["shard"]
    return version, owner


def update_map(documents: DataFrame, path: str, shards: int = SHARDS) -> tuple[int, list[int]]:
    """Edit the map stored at ``path`` for the present documents and store the result as its next version."""
    return store_map(documents.sparkSession, slot_loads(documents), path, shards)


def store_map(spark: SparkSession, loads: list[int], path: str, shards: int = SHARDS) -> tuple[int, list[int]]:
    """Edit the map stored at ``path`` for these bytes in each slot; returns the new version and each slot's shard."""
    version, current = read_map(spark, path)
    owner = rebalance(loads, shards, current)
    if owner != current:
        version += 1
        rows = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"), looked_up(owner, F.col("id")).cast("int").alias("shard"))
        rows.coalesce(1).withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
    return version, owner


def looked_up(values: list[int], index: Column) -> Column:
    """The value at an index of a list with one entry per slot."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), index.cast("int"))


def with_shard(documents: DataFrame, owner: list[int]) -> DataFrame:
    """All columns of the documents and the shard of each (a column named shard is replaced); moves no rows."""
    return documents.withColumn("shard", looked_up(owner, virtual_slot()).cast("int"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there; shards hold near-equal numbers of bytes.

    The map of slots is kept for the input folder, so a later run on grown data moves few documents.
    A null text has no bytes besides the row's own; repeated rows get a place each.
    """
    documents = work.stored(work.read(spark, root, "documents").select(
        "doc_id", row_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), virtual_slot().alias("virtual_slot")))
    stats = {r["virtual_slot"]: r for r in documents.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    loads = [stats[s]["bytes"] if s in stats else 0 for s in range(SLOTS)]
    _, owner = store_map(spark, loads, work_path(spark, "shard_map", input_tag(root)))
    filled, before = [0] * SHARDS, []
    for slot in range(SLOTS):
        before.append(filled[owner[slot]])
        filled[owner[slot]] += stats[slot]["n"] if slot in stats else 0
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return documents.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), looked_up(owner, F.col("virtual_slot")).cast("int").alias("shard"),
        (looked_up(before, F.col("virtual_slot")) + within - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def shard_corpus(documents: DataFrame, path: str | None = None) -> DataFrame:
    """The documents with their shard, by the map stored at ``path``, or by a new one that is not stored."""
    return with_shard(documents, update_map(documents, path)[1] if path else rebalance(slot_loads(documents), SHARDS))
