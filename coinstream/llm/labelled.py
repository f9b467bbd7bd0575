"""Bounded, repeatable samples of labelled texts, and the split between training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its doc_id as text, modulo the number of folds (null as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts (text, label) of at most ``per_class`` documents for either label, picked by a hash of doc_id.

    The picked ids are few by construction, so they can be broadcast to the documents.
    """
    ids = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    picked = [ids.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "label")


def prior_shift(labels: DataFrame, label: str, sampled: list[int]) -> float:
    """What to add to a log-odds score learnt from a sample with other class shares than all labels have."""
    import math

    counts = {r["label"]: r["n"] for r in labels.groupBy(F.col(label).cast("int").alias("label")).agg(F.count("*").alias("n")).collect()}
    share = [max(counts.get(value, 0), 1) / max(sampled[value], 1) for value in (0, 1)]
    return math.log(share[1] / share[0])
