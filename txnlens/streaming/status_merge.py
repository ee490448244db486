"""Merge delivered status changes into the stored table continuously.

Each micro-batch reduces its changes to one winner per transaction id (latest
``updated_at``, ties to the larger ``update_id``) and writes them to
``winners/batch_id=<id>``; changes with a null or unknown id go to
``rejects/batch_id=<id>``.  Writes overwrite their batch folder, so replaying a batch after
a failure changes nothing, and the checkpoint makes a restart resume at the next batch.

The merged table is the stored table with the winner over all batches applied.  Because the
winner of a set of changes does not depend on how they were batched, the result equals a
one-shot merge of every change.  Only the compact winner table is rewritten per batch,
never the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators.merge import apply_status_updates, rejected_updates, winning_updates
from txnlens.runtime import read_if_present
from txnlens.streaming import run_until_caught_up

WINNER_COLUMNS = ("transaction_id", "_new_status", "_new_updated_at", "_update_id")


def _merge_batch(table: DataFrame, out_dir: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        rejected_updates(table, batch).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")
        winning_updates(batch).write.mode("overwrite").parquet(f"{out_dir}/winners/batch_id={batch_id}")

    return merge


def start_status_merge(table: DataFrame, updates_stream: DataFrame, out_dir: str, available_now: bool = True):
    """Start merging a stream of status changes into ``table``'s change log under ``out_dir``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        updates_stream.writeStream.foreachBatch(_merge_batch(table, out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/merge")
        .trigger(**trigger)
        .start()
    )


def merged_table(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """The stored table with the winning change of every batch so far applied."""
    stored = read_if_present(spark, f"{out_dir}/winners")
    if stored is None:
        return table
    order = F.struct(F.col("_new_updated_at"), F.col("_update_id"))
    change = F.struct(*[F.col(c) for c in WINNER_COLUMNS[1:]])
    winners = (
        stored.groupBy("transaction_id")
        .agg(F.max_by(change, order).alias("w"))
        .select("transaction_id", *[F.col(f"w.{c}").alias(c) for c in WINNER_COLUMNS[1:]])
    )
    return apply_status_updates(table, winners)


def merge_status_stream(spark: SparkSession, table: DataFrame, source: str, schema, out_dir: str) -> DataFrame:
    """Run the merge over the delivered change files until caught up; return the merged table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 100).parquet(source)
    run_until_caught_up(start_status_merge(table, stream, out_dir))
    return merged_table(spark, table, out_dir)
