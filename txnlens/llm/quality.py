"""Document quality from two views that teach each other.

One classifier sees only the text: its words, pairs of neighbouring words, and how words are
written (case, closing marks, immediate repeats).  The other sees only what is known about the
page: source, language and stored length.  Both are naive Bayes models over hashed features, so
they are learnt from counts that every task adds up over its own rows.

Both views start from labelled rows.  In each round they score every unlabelled document, and the
rows that one view is sure of become training rows of the other.  Labelled rows that neither view
learns from calibrate the scores, decide whether a round made a view better, and combine the two.

A null text counts as empty, and null metadata as a value of its own.  Rows without a label are
unlabelled; a document labelled twice has its lower label.  With fewer than two kinds of labels
nothing can be learnt, and every document gets the score 1.  Texts are read whole, whatever their
length; equal rows get equal scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.chunks import free_worker_memory, slices
from txnlens.runtime import bound_arrow_batches, new_run_dir, stage

#: Bound of the labelled sample, in documents.  All unlabelled documents take part.
LABELLED_ROWS = 20_000
ROUNDS = 2
#: How sure a view must be of a row to teach it to the other.
SURE = 0.95
#: One labelled row in so many is kept for calibration.
HELD_OUT = 4

#: Evidence is a mean as if every text had so many more features that say nothing.
NEUTRAL = 3

#: Slots of the hashed features: words, pairs of words, pairs of word forms, and page metadata.
SLOTS = {"words": 1 << 16, "pairs": 1 << 16, "forms": 1 << 12, "page": 1 << 12}
STARTS = dict(zip(SLOTS, np.cumsum([0, *SLOTS.values()]), strict=False))
WIDTH = sum(SLOTS.values())
TEXT_PARTS = ("words", "pairs", "forms")
FIELDS = ("source", "lang", "n_chars", "text")


def _byte_classes() -> np.ndarray:
    """1 for small and non-ASCII letters, 2 for capitals, 3 for digits, and each other byte for itself."""
    table = np.arange(256, dtype=np.uint32)
    table[0x61:0x7B] = table[0x80:] = 1
    table[0x41:0x5B] = 2
    table[0x30:0x3A] = 3
    return table


BYTE_CLASSES = _byte_classes()
#: What a byte counts for in a word's hash, by its place; bytes behind the last place count alike.
PLACES = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)


def _mixed(*values: np.ndarray) -> np.ndarray:
    """One hash of several; their order counts."""
    out = np.zeros(len(values[0]), np.uint32)
    for value in values:
        out = (out ^ value) * np.uint32(0x9E3779B1)
        out ^= out >> np.uint32(15)
    return out


def text_features(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Texts and slots of all words, pairs of words and pairs of word forms; repeats count.

    ``data`` holds the texts' bytes with a space behind each text, which ends before its bound.  Words
    end at blanks.  A form is the class of a word's first two and last two bytes.
    """
    inside = data > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, last = edges[::2], edges[1::2] - 1
    if not len(first):
        return [(first, first)] * 3
    text = np.searchsorted(bounds, first, side="right")
    place = np.arange(first[0], len(data), dtype=np.int32) - np.repeat(first.astype(np.int32), np.diff(np.append(first, len(data))))
    parts = PLACES[np.minimum(place, len(PLACES) - 1)] * ((data[first[0] :] + np.uint32(1)) * inside[first[0] :])
    words = _mixed(np.add.reduceat(parts, first - first[0], dtype=np.uint32))
    forms = _mixed(*(BYTE_CLASSES[data[at]] for at in (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last)))
    near = np.flatnonzero(text[1:] == text[:-1])
    again = (words[near] == words[near + 1]).astype(np.uint32)
    found = (text, words), (text[near], _mixed(words[near], words[near + 1])), (text[near], _mixed(forms[near], forms[near + 1], again))
    return [(t, STARTS[part] + h.astype(np.int64) % SLOTS[part]) for part, (t, h) in zip(TEXT_PARTS, found, strict=True)]


def page_features(source: str | None, lang: str | None, n_chars: int | None) -> list[int]:
    """Slots of a page's source, language, both together, and length to the next power of two."""
    size = None if n_chars is None else int(n_chars).bit_length()
    values = f"source {source}", f"lang {lang}", f"both {source} {lang}", f"size {size}"
    return [int(STARTS["page"]) + zlib.crc32(v.encode()) % SLOTS["page"] for v in values]


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Number of rows, and rows and slots of their features by part, for slices of ``batch`` in turn.

    The last columns of ``batch`` are ``FIELDS``.
    """
    *page, texts = (batch.column(batch.num_columns - len(FIELDS) + i).to_pylist() for i in range(len(FIELDS)))
    texts = [t or "" for t in texts]
    for start, end in slices(texts):
        encoded = [t.encode() for t in texts[start:end]]
        bounds = np.cumsum([len(t) + 1 for t in encoded])
        data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
        slots = np.array([page_features(*row) for row in zip(*(c[start:end] for c in page), strict=True)])
        yield end - start, [*text_features(data, bounds), (np.repeat(np.arange(end - start), slots.shape[1]), slots.ravel())]


@dataclass
class Logistic:
    """Regularised logistic regression on standardised features."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
        """Newton's method; ``ridge`` keeps separable data finite."""
        center, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = np.column_stack(((x - center) / spread, np.ones(len(x))))
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-3
        weights = np.zeros(z.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            slope = z.T @ (p - y) + penalty * weights
            curve = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            weights -= step / max(1.0, np.abs(step).max() / 5)
        return cls(center, spread, weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.spread @ self.weights[:-1] + self.weights[-1], -15, 15)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))

    def loss(self, x: np.ndarray, y: np.ndarray) -> float:
        """Mean surprise at the labels ``y``."""
        return float(np.logaddexp(0, np.where(y == 1, -1, 1) * self.logit(x)).mean())


def log_odds(counts: np.ndarray) -> np.ndarray:
    """What each slot says for a good document, from its counts in bad (row 0) and good (row 1) ones."""
    out = np.zeros(WIDTH)
    for part, start in STARTS.items():
        own = counts[:, start : start + SLOTS[part]] + 0.5
        out[start : start + SLOTS[part]] = np.log(own[1] / own[1].sum()) - np.log(own[0] / own[0].sum())
    return out


def _evidence(rows: int, features: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """Mean log-odds of each row's words, pairs, forms and page; 0 where it has none."""
    return np.column_stack([np.bincount(row, weights[slot], rows) / (np.bincount(row, minlength=rows) + NEUTRAL) for row, slot in features])


def _batch_evidence(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(SLOTS))), *(_evidence(*found, weights) for found in _features(batch))])


@dataclass
class QualityModel:
    """Log-odds of all slots, the two views' calibration, and their combination."""

    weights: np.ndarray
    text: Logistic
    page: Logistic
    combined: Logistic | None = None

    def views(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.text.probability(evidence[:, :-1]), self.page.probability(evidence[:, -1:])

    def logits(self, evidence: np.ndarray) -> np.ndarray:
        return np.column_stack((self.text.logit(evidence[:, :-1]), self.page.logit(evidence[:, -1:])))

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        evidence = _batch_evidence(batch, self.weights)
        return *self.views(evidence), self.combined.probability(self.logits(evidence))


def _count(rows: DataFrame, model: QualityModel | None) -> np.ndarray:
    """Counts of every slot in bad and good documents.

    ``rows`` has quality and ``FIELDS``.  With a ``model``, labels come from its views instead: each
    view's sure rows are counted for the other.
    """

    def run(batches):
        free_worker_memory()
        counts = np.zeros((2, WIDTH), np.int64)
        for batch in batches:
            start = 0
            for rows, features in _features(batch):
                if model:
                    of_text, of_page = model.views(_evidence(rows, features, model.weights))
                else:
                    of_text = of_page = batch.column(0).slice(start, rows).to_numpy(zero_copy_only=False)
                start += rows
                for part, (row, slot) in zip(SLOTS, features, strict=True):
                    teacher = of_text if part == "page" else of_page
                    for label, chance in enumerate((1 - teacher, teacher)):
                        counts[label] += np.bincount(slot[chance[row] >= SURE], minlength=WIDTH)
        slot = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[0, slot]), pa.array(counts[1, slot])], names=["slot", "bad", "good"])

    found = rows.select("quality", *FIELDS).mapInArrow(run, "slot bigint, bad bigint, good bigint")
    found = found.groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()  # at most WIDTH rows
    counts = np.zeros((2, WIDTH), np.int64)
    counts[:, found["slot"].to_numpy()] = found["bad"].to_numpy(), found["good"].to_numpy()
    return counts


def _calibration_rows(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence and labels of the held-out rows, a part of the bounded sample."""

    def run(batches):
        for batch in batches:
            evidence = _batch_evidence(batch, weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(evidence), pa.list_(pa.float64()))], names=["doc_id", "quality", "evidence"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc_id", "quality", *FIELDS).mapInArrow(run, f"doc_id {id_type}, quality double, evidence array<double>").toArrow().sort_by("doc_id")
    return np.array(found["evidence"].to_pylist()), found["quality"].to_numpy()


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on ``docs``; ``labels`` has doc_id and quality (1 is good)."""
    bound_arrow_batches(docs.sparkSession)
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    mixed = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = docs.select("doc_id").join(marked, "doc_id").orderBy(*mixed).limit(LABELLED_ROWS)
    sample = sample.withColumn("place", F.row_number().over(Window.partitionBy("quality").orderBy(*mixed)))
    run_dir = new_run_dir(docs.sparkSession, "quality")
    sample = stage(sample, f"{run_dir}/sample")
    sizes = [r["count"] for r in sample.groupBy("quality").count().collect()]
    if len(sizes) < 2:
        return None
    labelled = stage(docs.select("doc_id", *FIELDS).join(F.broadcast(sample), "doc_id"), f"{run_dir}/labelled")
    held_out = F.col("place") % HELD_OUT == 0
    few = min(sizes) < HELD_OUT  # too few of a kind to set any aside
    taught, kept_back = (labelled, labelled) if few else (labelled.where(~held_out), labelled.where(held_out))
    unlabelled = docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_anti").withColumn("quality", F.lit(None).cast("double"))

    own = _count(taught, None)
    text, page = slice(0, STARTS["page"]), slice(STARTS["page"], WIDTH)
    best, least = None, [np.inf, np.inf]
    for turn in range(ROUNDS + 1):
        weights = log_odds(own + _count(unlabelled, best) if turn else own)
        evidence, y = _calibration_rows(kept_back, weights)
        views = Logistic.fit(evidence[:, :-1], y), Logistic.fit(evidence[:, -1:], y)
        losses = views[0].loss(evidence[:, :-1], y), views[1].loss(evidence[:, -1:], y)
        if best is None:
            best, least = QualityModel(weights, *views), list(losses)
            continue
        merged = QualityModel(best.weights.copy(), best.text, best.page)
        for i, (name, slots) in enumerate((("text", text), ("page", page))):
            if losses[i] < least[i]:
                merged.weights[slots] = weights[slots]
                setattr(merged, name, views[i])
                least[i] = losses[i]
        best = merged
    evidence, y = _calibration_rows(kept_back, best.weights)
    best.combined = Logistic.fit(best.logits(evidence), y)
    return best


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, text_score, page_score and score (each from 0 to 1) of every document."""
    bound_arrow_batches(docs.sparkSession)

    def run(batches):
        free_worker_memory()
        for batch in batches:
            found = model.scores(batch) if model else (np.ones(batch.num_rows),) * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=["doc_id", "text_score", "page_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *FIELDS).mapInArrow(run, f"doc_id {id_type}, text_score double, page_score double, score double")


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    bound_arrow_batches(docs.sparkSession)
    columns = docs.columns
    inner = docs.select(*columns, *[F.col(c).alias(f"_{c}") for c in FIELDS])

    def run(batches):
        free_worker_memory()
        for batch in batches:
            if model:
                batch = batch.filter(pa.array(model.scores(batch)[2] >= threshold))
            yield batch.select(columns)

    return inner.mapInArrow(run, docs.schema)
