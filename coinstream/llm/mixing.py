"""Interleave the documents of several sources so that any stretch of the result has the target mix.

Each source's documents are cut into equal blocks, and each block into two turns. As in Pfair scheduling,
the j-th turn of a source with weight w is released at (j - 1) / w and due at j / w; each place in the
order goes to the released turn with the earliest deadline. Time is cut into periods. How many turns
each source has had when a period begins follows from the weights alone, to within one turn, so all
periods are scheduled in parallel, and each keeps its sources within one more turn of their share. While
all sources last, a source is thus never a whole block ahead of or behind its share, however long the
table is.

Every document appears once. A source that runs out leaves its turns empty; the others keep their
proportions to each other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.tasks import ship_module

BLOCK_ROWS = 16
PERIOD = 4096
BUCKETS = 1024

ship_module(__name__)


def exact_shares(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in the very proportions of the weights, so that no rounding adds up over a long table."""
    scale = max((Fraction(weight).denominator for weight in weights.values()), default=1)  # all are powers of two
    return {source: int(Fraction(weight) * scale) for source, weight in weights.items()}


def turns_before(shares: dict[str, int], time: int) -> dict[str, int]:
    """How many turns each source has had by then: its share rounded down, or up for the greatest remainders."""
    total = sum(shares.values())
    had = {source: share * time // total for source, share in shares.items()}
    by_remainder = sorted(shares, key=lambda source: (-(shares[source] * time % total), source))
    for source in by_remainder[: time - sum(had.values())]:
        had[source] += 1
    return had


def schedule_period(shares: dict[str, int], turns: dict[str, int], number: int) -> Iterator[tuple[str, int, int]]:
    """One period's (source, its turn from 0, place in the order), by earliest deadline among the released turns.

    ``turns`` says how many turns each source has in all.
    """
    begin = number * PERIOD
    first, last = turns_before(shares, begin), turns_before(shares, begin + PERIOD)
    waiting = []  # release, deadline, source, turn within the period
    for source, had in first.items():
        if last[source] > had and turns.get(source, 0) > had:
            waiting.append((0, -(-PERIOD // (last[source] - had)), source, 0))
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    time = 0
    while waiting or ready:
        if not ready:
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, source, turn = heapq.heappop(ready)
        yield source, first[source] + turn, begin + time
        time, turn, due = time + 1, turn + 1, last[source] - first[source]
        if turn < due and first[source] + turn < turns[source]:
            heapq.heappush(waiting, (turn * PERIOD // due, -(-(turn + 1) * PERIOD // due), source, turn))


def schedule(spark: SparkSession, weights: dict[str, float], turns: dict[str, int]) -> DataFrame:
    """The place (_turn) of every turn (_block) of each source (_source), worked out period by period in parallel."""
    shares = exact_shares(weights)
    total = sum(shares.values())
    periods = max((((turns.get(source, 0) + 1) * total // share) // PERIOD + 1 for source, share in shares.items()), default=0)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                if rows := list(schedule_period(shares, turns, number)):
                    sources, blocks, places = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(sources), pa.array(blocks, pa.int64()), pa.array(places, pa.int64())], names=["_source", "_block", "_turn"])

    return spark.range(periods).mapInArrow(plan, "_source string, _block long, _turn long")


def flattened_weights(documents: DataFrame, power: float = 0.5) -> dict[str, float]:
    """Weights that favour small sources: the number of documents of each source to a power below one."""
    counts = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).count().collect()  # one row per source
    return {row["source"]: row["count"] ** power for row in counts}


def with_turns(documents: DataFrame, weights: dict[str, float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows and columns, and the columns turn (of the row) and place (within the turn).

    A turn has half a block's rows. A null source counts as the source named by the empty text. Sources
    without a weight add a turn each to every ``PERIOD``-th place, behind the turn that is due then. Within a source, the
    order is by a hash of the document, numbered bucket by bucket, so that one large source is spread
    over many tasks. Existing columns named turn or place are replaced.
    """
    spark = documents.sparkSession
    rows = documents.withColumns({
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("")), "_hash": F.xxhash64("doc_id", "text"),
    }).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)))
    sizes = work.stored(rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_size")))
    counts = sizes.groupBy("_source").agg(F.sum("_size").alias("n")).collect()  # one row per source
    turn_rows = block_rows // 2
    plan = schedule(spark, weights, {row["_source"]: -(-row["n"] // turn_rows) for row in counts})

    # Each bucket gets the turns of its own blocks, so that the documents need no further shuffle.
    before = F.sum("_size").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_size")
    starts = sizes.withColumn("_before", before)
    block = lambda number: F.floor(number / turn_rows)
    due = (starts.withColumn("_block", F.explode(F.sequence(block(F.col("_before")), block(F.col("_before") + F.col("_size") - 1))))
           .join(plan, ["_source", "_block"], "left")
           .groupBy("_source", "_bucket", "_before").agg(F.array_sort(F.collect_list("_turn")).alias("_turns")))
    row = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_hash", "doc_id")) - 1
    number, weighted = F.col("_before") + F.col("_row"), F.size("_turns") > 0
    place = (number % turn_rows).cast("int")
    return (
        rows.withColumn("_row", row).join(work.stored(due), ["_source", "_bucket"])
        .withColumn("turn", F.when(weighted, F.get("_turns", (block(number) - block(F.col("_before"))).cast("int")))
                    .otherwise((block(number) + 1) * PERIOD - 1))
        .withColumn("place", F.when(weighted, place).otherwise(place + turn_rows))
        .select(*[c for c in documents.columns if c.lower() not in ("turn", "place")], "turn", "place")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """When each document is due in a mix of all sources, weighted by the square roots of their sizes."""
    documents = work.read(spark, root, "documents")
    return with_turns(documents, flattened_weights(documents)).select("doc_id", "source", "turn", "place")


def in_turn(documents: DataFrame) -> DataFrame:
    """All rows and columns, turn and place, in mixed order: files, and the rows in them, follow the schedule."""
    mixed = with_turns(documents, flattened_weights(documents))
    return mixed.repartitionByRange("turn", "place").sortWithinPartitions("turn", "place")


def mix_corpus(documents: DataFrame) -> DataFrame:
    """The same rows and columns in mixed order."""
    return in_turn(documents).select(*documents.columns)
