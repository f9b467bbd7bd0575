"""Prepare a text corpus for training: quality, near-duplicates, benchmark passages, mix and shards.

Each stage takes the documents that the one before kept and returns those that it keeps, with the
same columns; the mix adds each document's turn and place, and the last stage its shard. ``run`` writes every
stage's result before the next reads it. That does not keep the order of rows, so the columns carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstream.llm import decontamination, mixing, near_duplicates, quality, sharding, work
from coinstream.session import input_tag, work_path


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier learnt from the labels takes for poor."""
    return quality.drop_poor_documents(docs, work.read(spark, sf_dir, "documents"), work.read(spark, sf_dir, "labels"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical ones."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain passages of the benchmark."""
    return decontamination.drop_contaminated(docs, work.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch has the target mix of sources; add turn and place."""
    return mixing.in_turn(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document; shards hold near-equal numbers of bytes.

    Documents keep the turn and place that the mix gave them. Read by these, each shard has the target
    mix of sources.
    """
    path = work_path(spark, "corpus_shard_map", input_tag(sf_dir))
    order = ["shard", *(column for column in ("turn", "place") if column in docs.columns)]
    return sharding.shard_corpus(docs, path).repartitionByRange(*order).sortWithinPartitions(*order)


STAGES = [
    ("quality_classifier", drop_poor),
    ("near_duplicates", drop_similar),
    ("benchmark_decontamination", drop_leaked),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = work.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.stored(stage(spark, docs, sf_dir))
    return docs
