"""Exact de-duplication of texts over a stream of arrivals.

Each arrival is reduced to a digest, its identifier and a locator of its content.  A
Structured Streaming aggregation keeps one entry per digest in RocksDB state that never
expires, so documents that arrive in later runs are matched against all earlier ones.  Hits,
the documents whose digest occurs more than once, are compared in full: the smallest and the
largest text of a digest are equal only if all of its texts are.  Should two texts ever share
a digest, their documents are grouped by the text itself.

Null counts as the empty text.  Of equal texts the row with the largest identifier stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.runtime import new_run_dir, stage

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Memory that the state stores of one executor share.
STATE_MB = 200


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_registry(spark: SparkSession, schema: T.StructType, state_dir: str) -> DataFrame:
    """Take the new files below ``arrivals`` in ``state_dir`` into the state kept there.

    Returns digest, keep_id, keep_locator and group_size over everything seen so far.  A stopped
    run goes on from its checkpoint; a batch that is repeated overwrites its own folder.
    """
    session = spark.newSession()  # the state store setting stays out of the caller's session
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # no disk set aside for small states
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")  # one bound for all stores of an executor
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", str(STATE_MB))
    session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")  # a store takes memory only while its task runs
    groups = (
        session.readStream.schema(schema)
        .parquet(f"{state_dir}/arrivals")
        .groupBy("digest")
        .agg(F.max(F.struct("id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("keeper.id").alias("keep_id"), F.col("keeper.locator").alias("keep_locator"), "group_size")
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/registry/batch={batch_id}")

    query = groups.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    registry = spark.read.schema(T.StructType([*groups.schema.fields, T.StructField("batch", T.LongType())])).parquet(f"{state_dir}/registry")
    newest = F.max_by(F.struct("keep_id", "keep_locator", "group_size"), "batch").alias("entry")
    return registry.groupBy("digest").agg(newest).select("digest", "entry.*")


def deduplicate(docs: DataFrame, *, state_dir: str | None = None, key: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Which of ``docs`` (doc_id, text) stay: doc_id, keep_id, group_size, kept, text_sha256.

    One row per input row.  With a ``state_dir`` from an earlier run, its documents count too.
    ``key`` is the digest that the state is keyed by.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "stream_dedup")
    state_dir = state_dir or f"{run_dir}/state"
    arrivals = docs.select(key(F.col("text")).alias("digest"), F.col("doc_id").alias("id"), F.input_file_name().alias("locator"), text_digest(F.col("text")).alias("text_sha256"))
    rows = stage(arrivals, f"{state_dir}/arrivals/run={uuid.uuid4().hex}")
    registry = stage(update_registry(spark, rows.schema, state_dir), f"{run_dir}/registry")

    labelled = rows.drop("locator").join(registry.drop("keep_locator"), "digest")
    labelled = stage(labelled.select(F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "digest"), f"{run_dir}/labelled")

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    hits = labelled.where("group_size > 1").select("doc_id", "digest")
    compared = docs.select("doc_id", text).join(hits, "doc_id")
    mixed = stage(compared.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least != most").select("digest"), f"{run_dir}/mixed")
    if not mixed.isEmpty():
        apart = compared.join(mixed, "digest", "left_semi")
        sizes = apart.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        regrouped = apart.join(sizes, "text").select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), text_digest(F.col("text")).alias("text_sha256"), "digest")
        labelled = labelled.join(mixed, "digest", "left_anti").unionByName(regrouped)
    return labelled.drop("digest")


#: The same result stated in SQL over a table ``documents``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
