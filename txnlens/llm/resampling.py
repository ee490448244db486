"""Choosing documents that resemble a target text collection, by importance resampling.

Runs of one to three words are hashed into buckets.  A bucket's gain says how much likelier it is
in the target than in the corpus; a document's weight is the sum of gains over its runs.  Adding
Gumbel noise and taking the highest scores draws documents without replacement, in proportion to
their importance.  The noise comes from a digest of the document's id, so a draw can be repeated.

Null and empty texts have no words: weight 0, and too short to be drawn.  Equal texts have equal
weights but noise of their own; equal scores go to the smaller doc_id.  Texts are read whole, at
any length.  An empty corpus gives no rows; an empty target is smoothed like any other.  Columns
other than doc_id and text play no part.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.order import numbered
from txnlens.llm.words import read_words, run_checksums
from txnlens.runtime import new_run_dir, stage

BUCKETS = 10_000
LONGEST_RUN = 3
#: Documents with fewer words are weighted but never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket."""

    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in read_words(batch.column(0)):
                for _, checksums in run_checksums(words, LONGEST_RUN):
                    counts += np.bincount(checksums % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "runs"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, runs bigint").groupBy("bucket").agg(F.sum("runs")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log-ratio of target to corpus in each bucket, in whole thousandths."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def run(batches):
        for batch in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for words in read_words(batch.column(1)):
                features, weight = np.zeros((2, words.texts), np.int64)
                for first, checksums in run_checksums(words, LONGEST_RUN):
                    features += words.per_text(first)
                    weight += words.per_text(first, gains[checksums % BUCKETS])
                parts.append(np.stack((words.per_text(words.runs(1)), features, weight)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.concatenate(parts, axis=1))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null unless drawn.

    The corpus is read twice: for the buckets' counts, then for the weights.  What reaches the driver
    and the tasks besides is one number per bucket.  Ranks come from a distributed sort.
    """
    run_dir = new_run_dir(docs.sparkSession, "resampling")
    weighed = weigh(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stage(weighed.withColumn("score", score), f"{run_dir}/scored")

    eligible = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(eligible).count() * percent // 100
    ranked = numbered(scored, [eligible.desc(), F.desc("score"), F.asc("doc_id")], f"{run_dir}/ranked", "place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
