"""Toxicity scores from a sparse linear model over words, word pairs and words one apart.

The model is a logistic regression trained by the FTRL-proximal method: every feature has its own
learning rate, which falls with the gradients it has seen, and an L1 penalty that keeps the weight
of most features at exactly zero.  What remains is small enough to go to every task.

A document's features are the distinct 32-bit hashes of its words, of neighbouring words, and of
words with one word between them; letter case of A-Z is ignored.  Texts are scored whole.  A null
or empty text has no features and gets the model's base rate.  Equal texts get equal scores.  If all
labels are alike, scores tend to that label; without labels every score is 0.  Columns other than
those named by a function play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.words import Words, read_words, run_checksums
from txnlens.runtime import new_run_dir, stage

#: Bounds of the training sample: labelled documents, and distinct features of all of them.
TRAINING_ROWS = 20_000
TRAINING_FEATURES = 40_000_000
#: A feature of fewer training documents says more about them than about toxicity.
LEAST_DOCUMENTS = 3
#: Slots, a power of two, in which features are counted roughly before they are counted exactly.
SLOTS = 1 << 25

LEARNING_RATE = 1.0
SMOOTHING = 1.0
L1 = 8.0
PASSES = 10


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word, pair of neighbours, and pair with one word between."""
    texts, hashes = [], []
    for first, checksums in run_checksums(words, 2):
        texts.append(words.text[first])
        hashes.append(checksums)
    if hashes:
        first = words.runs(2, skip=1)
        texts.append(words.text[first])
        # Odd factors mix the two words' hashes, so that their order counts.
        hashes.append(hashes[0][first] * np.uint32(0x9E3779B1) ^ hashes[0][first + 2] * np.uint32(0x85EBCA77))
    return np.concatenate([np.zeros(0, np.int64), *texts]), np.concatenate([np.zeros(0, np.uint32), *hashes])


def _distinct(texts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(texts << 32 | features)
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass
class ToxicityModel:
    """The features with a weight, in ascending order, their weights, and the base log-odds."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def __post_init__(self):
        self.known = np.zeros(1 << 22, bool)
        self.known[self.features >> 10] = True

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of toxicity of each text."""
        found = [np.zeros(0)]
        for words in read_words(texts):
            text, features = _features(words)
            maybe = self.known[features >> 10]
            text, features = _distinct(text[maybe], features[maybe])
            place = np.searchsorted(self.features, features)
            hit = np.append(self.features, -1)[place] == features
            found.append(np.bincount(text[hit], self.weights[place[hit]], words.texts))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found) + self.base, -30, 30)))


def _maybe_common(documents: list[np.ndarray]) -> list[np.ndarray]:
    """Each document's features that can be in ``LEAST_DOCUMENTS`` of them.

    Row n of a table of fixed size marks the slots met by more than n documents.  Features that share
    a slot may pass together; the many that only one document has mostly stay behind here.
    """
    met, last = np.zeros((LEAST_DOCUMENTS, SLOTS), bool), SLOTS - 1
    for features in documents:
        slots = features & last
        for n in range(LEAST_DOCUMENTS - 1, 0, -1):
            met[n, slots] |= met[n - 1, slots]
        met[0, slots] = True
    return [features[met[-1, features & last]] for features in documents]


def fit(documents: list[np.ndarray], labels: list[int]) -> ToxicityModel:
    """A model from the distinct features of each document and its label, 1 or 0."""
    documents = _maybe_common(documents)
    features, documents_with = np.unique(np.concatenate(documents), return_counts=True)
    features = features[documents_with >= LEAST_DOCUMENTS].astype(np.int64)
    closed = np.append(features, -1)
    rows = [(at := np.searchsorted(features, d))[closed[at] == d].astype(np.int32) for d in documents]
    # The last feature is in every document and free of the penalty: the base log-odds.
    base = len(features)
    rows = [np.append(r, base) for r in rows]
    penalty = np.append(np.full(base, L1), 0.0)
    pull, seen = np.zeros(base + 1), np.zeros(base + 1)

    def weights(at):
        excess = np.maximum(np.abs(pull[at]) - penalty[at], 0)
        return -np.sign(pull[at]) * excess * LEARNING_RATE / (SMOOTHING + np.sqrt(seen[at]))

    for _ in range(PASSES):
        for at, label in zip(rows, labels, strict=True):
            current = weights(at)
            error = 1 / (1 + np.exp(-np.clip(current.sum(), -30, 30))) - label
            total = seen[at] + error**2
            pull[at] += error - (np.sqrt(total) - np.sqrt(seen[at])) / LEARNING_RATE * current
            seen[at] = total
    final = weights(np.arange(base + 1))
    used = np.flatnonzero(final[:-1])
    return ToxicityModel(features[used], final[used], float(final[-1]))


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for words in read_words(batch.column(2)):
            text, features = _distinct(*_features(words))
            offsets = np.searchsorted(text, np.arange(words.texts + 1)).astype(np.int32)
            rows = batch.slice(start, words.texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.ListArray.from_arrays(offsets, features.astype(np.uint32).view(np.int32))], names=["doc_id", "label", "features"])
            start += words.texts


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents, labels, left = [], [], TRAINING_FEATURES
    for batch in batches:
        for label, features in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            left -= len(features)
            if left >= 0:
                documents.append(features.values.to_numpy().astype(np.uint32))  # a copy, so that the batch can go
                labels.append(label)
    if documents:
        model = fit(documents, labels)
        columns = np.append(model.features, -1), np.append(model.weights, model.base)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from a bounded sample of the labelled ``docs``; ``labels`` has doc_id and toxic.

    All tasks turn the sample's texts into features; one task then learns from them.
    """
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    mixed = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = docs.select("doc_id").join(marked, "doc_id").orderBy(*mixed).limit(TRAINING_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    features = stage(texts.mapInArrow(_document_features, "doc_id bigint, label int, features array<int>"), f"{new_run_dir(docs.sparkSession, 'toxicity')}/features")
    learnt = features.repartition(1).sortWithinPartitions(*mixed).mapInArrow(_fit_rows, "feature bigint, weight double").collect()
    if not learnt:
        return None
    found = np.array([r["feature"] for r in learnt[:-1]], np.int64)
    return ToxicityModel(found, np.array([r["weight"] for r in learnt[:-1]]), learnt[-1]["weight"])


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every document."""

    def run(batches):
        for batch in batches:
            found = model.scores(batch.column(1)) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")
