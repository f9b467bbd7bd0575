"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams that it contains, hashed into a fixed number of slots.
Each slot has the log ratio of how often toxic and other training texts contain it. The slots whose
ratio is most significant are kept, the ratios scale them, and a logistic regression on the scaled
features gives the weights. Scoring looks up one weight for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.llm.arrow_text import Hasher, chunks
from coinstream.llm.labelled import fold, labelled_sample, prior_shift
from coinstream.tasks import ship_module

NGRAMS = (4, 5, 6)
SLOTS = 1 << 18
SELECTED = 4096
PER_CLASS = 5000
FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_SCORE = 0.7

ship_module(__name__)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class NgramModel:
    weights: np.ndarray  # one for each slot
    bias: float


def _ngrams(data: np.ndarray, offsets: np.ndarray, hasher: Hasher, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every distinct n-gram of each row whose slot is wanted."""
    sums, found = hasher.sums(_LOWER[data]), []
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for n in NGRAMS:
        starts = np.flatnonzero(np.arange(len(data)) + n <= ends)
        slots = (hasher.substring(sums, starts, starts + n) % np.uint64(SLOTS)).astype(np.int64)
        hit = wanted[slots]
        rows = np.searchsorted(offsets, starts[hit], "right") - 1
        found.append(rows * SLOTS + slots[hit])
    keys = np.unique(np.concatenate(found))
    return keys // SLOTS, keys % SLOTS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of either label contain each slot; slot -1 counts the texts."""
    counts, texts, hasher = np.zeros((2, SLOTS), np.int64), np.zeros(2, np.int64), Hasher()
    for rows, data, offsets in chunks(batches, "text"):
        label = rows.column("label").to_numpy()
        row, slot = _ngrams(data, offsets, hasher, np.ones(SLOTS, bool))
        texts += np.bincount(label, minlength=2)
        for value in (0, 1):
            counts[value] += np.bincount(slot[label[row] == value], minlength=SLOTS)
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.r_[-1, used]), pa.array(np.r_[texts[0], counts[0, used]]), pa.array(np.r_[texts[1], counts[1, used]])],
        names=["slot", "other", "toxic"])


def _selected_features(selected: np.ndarray):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, hasher = np.zeros(SLOTS, bool), Hasher()
        wanted[selected] = True
        for rows, data, offsets in chunks(batches, "text"):
            row, slot = _ngrams(data, offsets, hasher, wanted)
            bounds = np.searchsorted(row, np.arange(rows.num_rows + 1))
            slots = [slot[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(slots, pa.binary())], names=["label", "slots"])

    return features


def fit(sample: DataFrame, steps: int = 300, penalty: float = 1e-3) -> tuple[NgramModel, list[int]]:
    """Learn from texts (text, label); returns the model and the number of texts of label 0 and 1."""
    sample = work.stored(sample)
    table = np.zeros((2, SLOTS))
    totals = [0, 0]
    counted = sample.mapInArrow(_count, "slot long, other long, toxic long").groupBy("slot").agg(F.sum("other"), F.sum("toxic"))
    for slot, other, toxic in counted.collect():  # at most SLOTS + 1 rows
        if slot < 0:
            totals = [other, toxic]
        else:
            table[:, slot] = other, toxic
    share = (table + 0.5) / (np.array(totals)[:, None] + 1)
    ratio = np.log(share[1] / share[0])
    error = np.sqrt(1 / (table[0] + 0.5) + 1 / (table[1] + 0.5))
    selected = np.argsort(-np.abs(ratio) / error, kind="stable")[:SELECTED]
    selected = selected[table[:, selected].sum(0) > 0]

    rows = sample.mapInArrow(_selected_features(selected), "label int, slots binary").collect()  # bounded by the sample
    label = np.array([r["label"] for r in rows], float)
    slots = [np.frombuffer(r["slots"], np.int32) for r in rows]
    doc = np.repeat(np.arange(len(rows)), [len(s) for s in slots])
    column = np.searchsorted(np.sort(selected), np.concatenate([*slots, np.zeros(0, np.int32)]))
    scale = ratio[np.sort(selected)]
    weights, bias = np.zeros(len(selected)), 0.0
    moment, square = np.zeros(len(selected) + 1), np.zeros(len(selected) + 1)
    for step in range(1, steps + 1):  # Adam over the whole sample
        score = np.bincount(doc, (weights * scale)[column], len(rows)) + bias
        slope = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / max(len(rows), 1)
        gradient = np.r_[np.bincount(column, slope[doc], len(selected)) * scale + penalty * weights, slope.sum()]
        moment, square = 0.9 * moment + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    full = np.zeros(SLOTS)
    full[np.sort(selected)] = weights * scale
    return NgramModel(full, float(bias)), totals


def score(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Per document doc_id and score, the probability that its text is toxic.

    A null or empty text has no n-grams, so the bias alone decides; repeated rows give a row each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, hasher = shared.value.weights, Hasher()
        for rows, data, offsets in chunks(batches, "text"):
            row, slot = _ngrams(data, offsets, hasher, weights != 0)
            total = np.bincount(row, weights[slot], rows.num_rows) + shared.value.bias
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled documents outside the held-out fold."""
    documents = work.read(spark, root, "documents")
    labels = work.read(spark, root, "labels").where(fold(FOLDS) != HELD_OUT_FOLD)
    model, sampled = fit(labelled_sample(documents, labels, "toxic", PER_CLASS))
    model.bias += prior_shift(labels, "toxic", sampled)
    return score(documents, model).select(
        "doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
