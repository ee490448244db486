"""The history of each transaction's status, from stored rows and delivered changes.

Every status event is a point in time: a stored row says what held when it was last updated, a
delivered change says what held from then on.  Neighbouring events with the same status form one
period, and each period lasts until the next one begins.

Events are put in order by ranges of (transaction, time), so an id with very many events spreads over
tasks.  What a range needs to know of the one beside it is a single row, and these rows, one for each
range, are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.runtime import new_run_dir, stage

ORDER = ("transaction_id", "valid_from")


def status_events(table: DataFrame, updates: DataFrame) -> DataFrame:
    """transaction_id, valid_from and status: one event for each id and instant.

    At the same instant a stored row goes before a change.  Of stored rows the last status in
    code-point order counts, null only if there is no other; of changes that with the largest id.
    Null ids and changes of ids that ``table`` does not hold are left out.
    """
    stored = table.where("transaction_id is not null")
    changes = updates.join(stored, "transaction_id", "left_semi")
    events = stored.select("transaction_id", "updated_at", F.lit(True).alias("is_stored"), F.lit(0).cast("bigint").alias("update_id"), F.col("transaction_status").alias("status"))
    events = events.unionByName(changes.select("transaction_id", "updated_at", F.lit(False).alias("is_stored"), "update_id", F.col("new_status").alias("status")))
    # structs compare field by field, nulls first
    latest = F.max(F.struct("is_stored", "update_id", "status")).alias("event")
    return events.groupBy("transaction_id", F.col("updated_at").alias("valid_from")).agg(latest).select(*ORDER, F.col("event.status").alias("status"))


def _with_neighbour(rows: DataFrame, ahead: bool) -> DataFrame:
    """``rows`` with ``near``, the whole row before each (or after it), null at the end of all rows."""
    step, edge = (F.lead, F.min) if ahead else (F.lag, F.max)
    row = F.struct(*ORDER, "status")
    edges = rows.groupBy("range").agg(edge(row).alias("edge"))
    beyond = edges.select("range", step("edge").over(Window.orderBy("range")).alias("beyond"))
    within = step(row).over(Window.partitionBy("range").orderBy(*ORDER))
    return rows.join(F.broadcast(beyond), "range").withColumn("near", F.coalesce(within, "beyond")).drop("beyond")


def status_history(table: DataFrame, updates: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per period: transaction_id, status, valid_from, valid_to and is_current.

    An id's periods follow each other without gaps or overlaps; the last one has no end and is the
    current one.  The order and repetition of input rows make no difference.
    """
    spark = table.sparkSession
    run_dir = new_run_dir(spark, "status_history")
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    events = status_events(table, updates).repartitionByRange(n, *ORDER).withColumn("range", F.spark_partition_id())
    same_id = F.col("near.transaction_id").eqNullSafe(F.col("transaction_id"))
    changed = ~(same_id & F.col("near.status").eqNullSafe(F.col("status")))
    periods = _with_neighbour(stage(events, f"{run_dir}/events"), ahead=False).where(changed).drop("near")
    periods = _with_neighbour(stage(periods, f"{run_dir}/periods"), ahead=True)
    return periods.select("transaction_id", "status", "valid_from", F.when(same_id, F.col("near.valid_from")).alias("valid_to"), (~same_id).alias("is_current"))
