"""Merging delivered status changes into the stored transaction table.

Changes are delivered at least once and out of order.  For each transaction the winning
change has the latest ``updated_at`` (ties to the larger ``update_id``); it is applied to
every stored row of that id whose ``updated_at`` is null or earlier.  Picking the winner is
idempotent and order-free, so merging the same changes twice, or in any batching, gives the
same table.

Plan shape: de-duplicate deliveries and pick the winner per id with one grouped aggregate
(partial aggregate before the shuffle, so a transaction with many changes costs one row per
task), then one left join of the stored table to the winners.  When the winners are few
Spark broadcasts them; otherwise it shuffles both sides on the id and adaptive execution
splits a skewed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winning_updates(updates: DataFrame) -> DataFrame:
    """One row per transaction id: the latest change (ties to the larger update_id).

    Null ids are ignored.  Exact re-deliveries (same ``update_id``) do not change the winner,
    because the maximum of a set does not depend on repeats.
    """
    order = F.struct(F.col("updated_at"), F.col("update_id"))
    change = F.struct(F.col("new_status"), F.col("updated_at"), F.col("update_id"))
    return (
        updates.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(change, order).alias("w"))
        .select(
            "transaction_id",
            F.col("w.new_status").alias("_new_status"),
            F.col("w.updated_at").alias("_new_updated_at"),
            F.col("w.update_id").alias("_update_id"),
        )
    )


def apply_status_updates(table: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply winning changes to the stored rows; ids absent from the table are not inserted."""
    joined = table.join(winners.select("transaction_id", "_new_status", "_new_updated_at"), "transaction_id", "left")
    applies = F.col("_new_updated_at").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("updated_at") < F.col("_new_updated_at"))
    )
    out = []
    for c in table.columns:
        if c == "transaction_status":
            out.append(F.when(applies, F.col("_new_status")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(applies, F.col("_new_updated_at")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def status_update_upsert(table: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored table with every delivered status change merged in, latest change winning."""
    return apply_status_updates(table, winning_updates(updates))


def rejected_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Deliveries that cannot be applied: a null id, or an id the table does not hold."""
    known = table.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    null_ids = updates.where(F.col("transaction_id").isNull()).withColumn("reject_reason", F.lit("null_transaction_id"))
    unknown = (
        updates.where(F.col("transaction_id").isNotNull())
        .join(known, "transaction_id", "left_anti")
        .withColumn("reject_reason", F.lit("unknown_transaction_id"))
    )
    cols = [*updates.columns, "reject_reason"]
    return null_ids.select(*cols).unionByName(unknown.select(*cols))
