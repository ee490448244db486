"""Continuous ingest of landed payments into a raw table, dropping re-sent rows.

A landed row is dropped when a row with the same transaction id was ingested at most
``resend_window`` before it (by ``landed_at``); rows without an id go to a quarantine table.

Each micro-batch runs as plain Spark SQL inside ``foreachBatch``:

1. the batch's distinct landing times per id are sorted and folded (``aggregate``, inside
   the JVM) starting from the id's last ingested time, keeping a time only when it is more
   than the window after the last kept one;
2. one row per kept (id, landing time) is appended to ``raw/batch_id=<n>``;
3. the last ingested time of every id seen within the window is written as state version
   ``state/batch_id=<n>``, read by batch ``n + 1``.

Every write overwrites its own batch folder and batch ``n`` reads only state version
``n - 1``, so replaying a batch after a failure writes the same files; the checkpoint makes
a restart resume at the next batch, with no row lost or written twice.  State older than the
window is dropped as it is carried forward, so its size follows the ids of one window, not
the whole history.  A micro-batch's size is bounded by ``maxFilesPerTrigger``, which bounds
the per-id arrays folded in step 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.runtime import read_if_present
from txnlens.streaming import run_until_caught_up

STATE_SCHEMA = "transaction_id string, last_ingested timestamp_ntz"


def _latest_state(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """State written by the most recent batch before ``batch_id`` (empty at the start)."""
    versions = read_if_present(spark, f"{out_dir}/state")
    if versions is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    previous = versions.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if previous is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return versions.where(F.col("batch_id") == previous).select("transaction_id", "last_ingested")


def kept_landings(batch: DataFrame, state: DataFrame, window_hours: int) -> DataFrame:
    """(transaction_id, landed_at) pairs of the batch that are ingested."""
    window = F.expr(f"INTERVAL {window_hours} HOURS")
    times = batch.groupBy("transaction_id").agg(F.array_sort(F.collect_set("landed_at")).alias("_times"))
    with_state = times.join(state, "transaction_id", "left")
    start = F.struct(
        F.col("last_ingested").alias("last"),
        F.array().cast("array<timestamp_ntz>").alias("kept"),
    )

    def step(acc, t):
        take = acc["last"].isNull() | (t > acc["last"] + window)
        return F.when(take, F.struct(t.alias("last"), F.array_append(acc["kept"], t).alias("kept"))).otherwise(acc)

    folded = with_state.select("transaction_id", F.aggregate("_times", start, step).alias("_f"))
    return folded.select("transaction_id", F.explode("_f.kept").alias("landed_at"))


def _ingest_batch(out_dir: str, window_hours: int, columns: list[str]):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.where(F.col("transaction_id").isNull()).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch_id={batch_id}"
        )
        rows = batch.where(F.col("transaction_id").isNotNull())
        state = _latest_state(spark, out_dir, batch_id)
        kept = kept_landings(rows, state, window_hours)
        ingested = rows.join(kept, ["transaction_id", "landed_at"], "left_semi").dropDuplicates(["transaction_id", "landed_at"])
        ingested.select(*columns).write.mode("overwrite").parquet(f"{out_dir}/raw/batch_id={batch_id}")
        horizon = rows.agg(F.max("landed_at")).first()[0]
        latest = kept.groupBy("transaction_id").agg(F.max("landed_at").alias("last_ingested"))
        carried = state.join(latest, "transaction_id", "left_anti").unionByName(latest)
        if horizon is not None:
            carried = carried.where(F.col("last_ingested") >= F.lit(horizon) - F.expr(f"INTERVAL {window_hours} HOURS"))
        carried.write.mode("overwrite").parquet(f"{out_dir}/state/batch_id={batch_id}")

    return ingest


def start_payment_ingest(stream: DataFrame, out_dir: str, *, resend_window_hours: int = 24, available_now: bool = True):
    """Start the ingest over a stream of landed payments (in landing order)."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        stream.writeStream.foreachBatch(_ingest_batch(out_dir, resend_window_hours, stream.columns))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/ingest")
        .trigger(**trigger)
        .start()
    )


def ingest_landed_payments(spark: SparkSession, source: str, schema, out_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Run the ingest over the landed files at ``source`` until caught up; return the raw table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    run_until_caught_up(start_payment_ingest(stream, out_dir))
    return spark.read.parquet(f"{out_dir}/raw").select(*schema.names)
