"""Document quality from attention-based multiple-instance learning.

Labels say whether a document is good, not which of its passages make it so. Every passage is
encoded; a gated attention, learnt from the document labels alone, weighs the passages; the weighted
sum of their encodings is scored. A document whose junk fills a few passages can thus be told from
one that merely has an odd line, and long texts need no cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.llm.arrow_text import Hasher, chunks, folded_words
from coinstream.llm.labelled import fold, labelled_sample, prior_shift
from coinstream.tasks import ship_module

PASSAGE_BYTES = 512
HIDDEN = 24
PER_CLASS = 2500
FOLDS, HELD_OUT_FOLD = 5, 0
GOOD_SCORE = 0.3
FEATURES = 128 + 4

ship_module(__name__)


def _passages(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Features of each row's passages, and the number of passages before each row (one at least).

    A passage is about PASSAGE_BYTES long. Its features are the shares of the 128 ASCII bytes, the
    share of other bytes, its mean word length, the share of words that repeat the word before, and
    the share that repeats an earlier word of the passage.
    """
    size = np.diff(offsets)
    count = np.maximum(1, -(-size // PASSAGE_BYTES))
    first = np.r_[0, np.cumsum(count)]
    total = first[-1]
    within = np.arange(len(data)) - np.repeat(offsets[:-1], size)
    passage = np.repeat(first[:-1], size) + within * np.repeat(count, size) // np.maximum(np.repeat(size, size), 1)
    histogram = np.bincount(passage * 129 + np.minimum(data, 128), minlength=total * 129).reshape(total, 129)
    length = np.maximum(histogram.sum(1), 1)

    _, starts, ends, _, hashes = folded_words(data, offsets, hasher)
    of = passage[starts] if len(starts) else np.zeros(0, np.int64)
    words = np.maximum(np.bincount(of, minlength=total), 1)
    again = np.zeros(len(of), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    distinct = np.unique(np.c_[of.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)])
    features = np.empty((total, FEATURES), np.float32)
    features[:, :129] = np.sqrt(histogram / length[:, None])
    features[:, 129] = np.bincount(of, ends - starts, total) / words / 10
    features[:, 130] = np.bincount(of[again], minlength=total) / words
    features[:, 131] = 1 - np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=total) / words
    return features, first


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for rows, data, offsets in chunks(batches, "text"):
        features, first = _passages(data, offsets, hasher)
        packed = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(packed, pa.binary())], names=["label", "features"])


class AttentionModel:
    """Encoder, gated attention and scorer; ``first`` says where each document's passages begin."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.spread, self.shift = mean, spread, 0.0
        shapes = {"encode": (len(mean) + 1, HIDDEN), "gate": (HIDDEN, HIDDEN), "view": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "judge": (HIDDEN + 1,)}
        self.weights = {k: random.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, size = self.weights, np.diff(first)
        x = np.c_[np.clip((features - self.mean) / self.spread, -5, 5), np.ones(len(features))]
        h = np.tanh(x @ w["encode"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        level = (view * gate) @ w["attend"]
        level = np.exp(level - np.repeat(np.maximum.reduceat(level, first[:-1]), size))
        share = level / np.repeat(np.add.reduceat(level, first[:-1]), size)
        bag = np.add.reduceat(share[:, None] * h, first[:-1])
        return {"x": x, "h": h, "view": view, "gate": gate, "share": share, "bag": bag, "score": bag @ w["judge"][:-1] + w["judge"][-1]}

    def log_odds(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(features, first)["score"] + self.shift

    def gradients(self, features: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        f, w, size = self._forward(features, first), self.weights, np.diff(first)
        slope = (1 / (1 + np.exp(-f["score"])) - label) / len(label)
        d_bag = np.repeat(slope[:, None] * w["judge"][:-1], size, 0)
        d_share = (d_bag * f["h"]).sum(1)
        d_level = f["share"] * (d_share - np.repeat(np.add.reduceat(f["share"] * d_share, first[:-1]), size))
        d_gated = d_level[:, None] * w["attend"]
        d_view = d_gated * f["gate"] * (1 - f["view"] ** 2)
        d_gate = d_gated * f["view"] * f["gate"] * (1 - f["gate"])
        d_h = d_bag * f["share"][:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T
        return {"encode": f["x"].T @ (d_h * (1 - f["h"] ** 2)), "view": f["h"].T @ d_view, "gate": f["h"].T @ d_gate,
                "attend": (f["view"] * f["gate"]).T @ d_level, "judge": np.r_[f["bag"].T @ slope, slope.sum()]}


def fit(sample: DataFrame, epochs: int = 30, batch: int = 128, rate: float = 3e-3) -> tuple[AttentionModel, list[int]]:
    """Learn from texts (text, label); returns the model and the number of texts of label 0 and 1."""
    rows = sample.mapInArrow(_encode, "label int, features binary").collect()  # bounded by the sample
    rows.sort(key=lambda r: r["features"])
    label = np.array([r["label"] for r in rows], float)
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    every = np.concatenate([*bags, np.zeros((1, FEATURES), np.float32)])
    model = AttentionModel(every.mean(0), every.std(0) + 0.01)
    random, step = np.random.default_rng(1), 0
    moment, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(bags)), -(-len(bags) // batch)) if bags else []:
            step += 1
            first = np.r_[0, np.cumsum([len(bags[i]) for i in part])]
            for k, g in model.gradients(np.concatenate([bags[i] for i in part]), first, label[part]).items():
                g = g + 1e-4 * model.weights[k]
                moment[k], square[k] = 0.9 * moment[k] + 0.1 * g, 0.999 * square[k] + 0.001 * g**2
                model.weights[k] -= rate * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model, [int((label == 0).sum()), int((label == 1).sum())]


def score(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Per document doc_id, text_hash and score, the probability that it is good.

    A null or empty text is one passage without characters; repeated rows give a row each.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for rows, data, offsets in chunks(batches, "text"):
            total = np.clip(model.log_odds(*_passages(data, offsets, hasher)), -500, 500)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(1 / (1 + np.exp(-total)))], names=["doc_id", "text_hash", "score"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(scores, "doc_id long, text_hash long, score double")


def train(documents: DataFrame, labels: DataFrame) -> AttentionModel:
    """A model learnt from the labelled documents outside the held-out fold."""
    labels = labels.where(fold(FOLDS) != HELD_OUT_FOLD)
    model, sampled = fit(labelled_sample(documents, labels, "quality", PER_CLASS))
    model.shift = prior_shift(labels, "quality", sampled)
    return model


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled documents outside the held-out fold."""
    documents = work.read(spark, root, "documents")
    scored = score(documents, train(documents, work.read(spark, root, "labels")))
    return scored.select("doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def drop_poor_documents(documents: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least GOOD_SCORE, with all of their columns.

    The classifier learns from the labelled ones among the examples (doc_id, text).
    """
    model = train(examples, labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for rows, data, offsets in chunks(batches, "text"):
            odds = model.log_odds(*_passages(data, offsets, hasher))
            yield rows.filter(pa.array(odds >= np.log(GOOD_SCORE / (1 - GOOD_SCORE))))

    return documents.mapInArrow(good, documents.schema)
