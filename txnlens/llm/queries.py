"""Each operator over a folder of tables.

Every function takes a session and a folder with ``documents.parquet``, ``labels.parquet``,
``benchmark.parquet``, ``conversations.parquet`` and ``embeddings.parquet``, and returns the
operator's result over the whole table.  Tokenizer
files come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import bpe, language, licenses, near_dedup, packing, pii, prefix_trie, quality, resampling, stream_dedup, topk, toxicity
from txnlens.runtime import new_run_dir, stage


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families stated in each document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when equal texts are reduced to one."""
    return stream_dedup.deduplicate(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third of them is held out of the training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    references = language.reference_texts(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), references)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of each document, and whether it would be kept."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score(docs, quality.train(docs, table(spark, data_dir, "labels")))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, over quantised components."""
    rows = table(spark, data_dir, "embeddings").where(topk.is_finite(F.col("embedding")))
    vectors = stage(rows.select("vec_id", topk.quantize(F.col("embedding")).alias("vector")), f"{new_run_dir(spark, 'topk')}/vectors")
    return topk.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    return bpe.encode_documents(table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), keep_ids=False)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return pii.detect(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_definition("word_bpe_49k.json"))


def benchmark_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like the benchmark's texts, drawn by importance."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared openings of all conversations, and what caching them would save."""
    return prefix_trie.prefix_trie(table(spark, data_dir, "conversations"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them is held out of the training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs.where(~held_out), table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
