"""Hourly fraud monitor over a stream of landed payments, by event time.

Event time is the parsed ``timestamp`` text.  Rows that do not parse are ignored, and so are
rows that landed more than ``lateness`` after their event time.

A row is seen at its event time, or when it landed if its event time lies ahead of that.  The
watermark trails the latest time seen by ``lateness``, so a wrong year in one row cannot close
the windows of rows still to come.  A one-hour window is emitted once -- in append mode, through
an exactly-once file sink -- when the watermark passes its end, because no row that is still
accepted can change it after that.  Rows from ahead of their time form parts of their own, and a
window's value is the sum of its parts.  State holds only the open parts, so it stays small
however long the stream runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.parsing import parse_flag_lenient, parse_timestamp_text
from txnlens.streaming import instant_wall_clock, run_until_caught_up, wall_clock_instant

PART_SCHEMA = "seen_hour timestamp_ntz, window_start timestamp_ntz, transaction_count bigint, fraud_count bigint"


def accepted_events(df: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """(event_time, landed_at, is_fraud, event_instant, seen) of rows with a parseable time that landed in time."""
    event_time = parse_timestamp_text(F.col("timestamp"))
    fraud = parse_flag_lenient(F.col("fraud_flag"), dict(df.dtypes).get("fraud_flag", "string"))
    events = df.select(event_time.alias("event_time"), F.col("landed_at"), fraud.alias("is_fraud"))
    late = F.col("landed_at") > F.col("event_time") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    accepted = events.where(F.col("event_time").isNotNull() & ~late)
    seen = F.least("event_time", F.col("landed_at").cast("timestamp_ntz"))
    return accepted.withColumns({"event_instant": wall_clock_instant(F.col("event_time")), "seen": wall_clock_instant(seen)})


def hourly_counts(events: DataFrame) -> DataFrame:
    """Per one-hour event-time window: rows, fraud rows and the unrounded fraud rate."""
    agg = events.groupBy(F.window("event_instant", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count_if("is_fraud").alias("fraud_count")
    )
    return agg.select(
        instant_wall_clock(F.col("w.start")).alias("window_start"),
        instant_wall_clock(F.col("w.end")).alias("window_end"),
        "transaction_count",
        "fraud_count",
        (F.col("fraud_count") / F.col("transaction_count") * 100).cast("double").alias("fraud_rate"),
    )


def window_parts(events: DataFrame) -> DataFrame:
    """Counts per one-hour window and the hour in which its rows were ``seen``, which closes the part."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("event_instant") / 3600) * 3600)
    parts = events.groupBy(F.window("seen", "1 hour").alias("w"), start.alias("start")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count_if("is_fraud").alias("fraud_count")
    )
    return parts.select(instant_wall_clock(F.col("w.start")).alias("seen_hour"), instant_wall_clock(F.col("start")).alias("window_start"), "transaction_count", "fraud_count")


def start_fraud_monitor(stream: DataFrame, out_dir: str, *, lateness_hours: int = 48, available_now: bool = True):
    """Start the monitor; closed parts of windows are appended to ``out_dir/windows``."""
    events = accepted_events(stream, lateness_hours).withWatermark("seen", f"{lateness_hours} hours")
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        window_parts(events)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/windows")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/windows")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def monitor_landed_payments(spark: SparkSession, source: str, schema, out_dir: str, lateness_hours: int = 48) -> DataFrame:
    """Run the monitor over the landed files until caught up; return every window's final value.

    Parts that the watermark has closed come from the sink.  When the input is finite and fully
    read, the parts still open are final as well; they are computed from the rows that landed
    since the watermark, so older files are skipped by their statistics.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    query = run_until_caught_up(start_fraud_monitor(stream, out_dir, lateness_hours=lateness_hours))
    closed = spark.read.schema(PART_SCHEMA).parquet(f"{out_dir}/windows")
    progress = query.lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark")
    landed = spark.read.schema(schema).parquet(source)
    if watermark:
        since = dt.datetime.fromisoformat(watermark).replace(tzinfo=None) - dt.timedelta(hours=1)
        landed = landed.where(F.col("landed_at") >= F.lit(since.isoformat(" ")).cast(landed.schema["landed_at"].dataType))
    still_open = window_parts(accepted_events(landed, lateness_hours)).join(closed.select("seen_hour").distinct(), "seen_hour", "left_anti")
    parts = closed.unionByName(still_open).groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("transaction_count", "fraud_count")])
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    rate = (F.col("fraud_count") / F.col("transaction_count") * 100).cast("double")
    return parts.select("window_start", end.alias("window_end"), "transaction_count", "fraud_count", rate.alias("fraud_rate"))
