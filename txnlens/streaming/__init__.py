"""Structured Streaming jobs: landed-payment ingest, hourly fraud monitor, status-change merge.

Each job reads a stream, keeps its progress in a checkpoint folder (so a restart resumes
exactly where it stopped) and writes through an exactly-once file sink or an idempotent
``foreachBatch``.  ``run_until_caught_up`` processes everything available and stops, which
is how the jobs run as scheduled incremental batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def wall_clock_instant(ntz: Column) -> Column:
    """A zone-less time as the instant with the same UTC wall clock.

    Watermarks and time windows need instants; reading the wall clock as UTC keeps hourly
    windows on whole hours whatever the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
    return F.timestamp_micros(micros)


def instant_wall_clock(ts: Column) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC wall clock of an instant, zone-less."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
