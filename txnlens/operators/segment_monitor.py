"""Daily payments and frauds of every segment against what the four weeks before suggest.

A segment is one value of one attribute.  Payments are first counted by day and segment, which leaves a
small table; days without payments are added there, and only for segments that are ever large enough.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("transaction_type", "merchant_category", "sender_state", "sender_age_group", "device_type", "network_type")
DAYS = 28


def segment_anomalies(table: DataFrame, least_expected: float = 5, deviations: float = 3) -> DataFrame:
    """One row per segment, measure and day: observed, expected, deviation and is_anomaly.

    ``expected`` and ``deviation`` are the mean and sample standard deviation of the 28 days before.
    Days with fewer days before them, or a smaller expectation than ``least_expected``, have no row.
    A day is an anomaly if it is more than ``deviations`` deviations off, compared in whole numbers.
    """
    dated = table.where("timestamp is not null").select(F.to_date("timestamp").alias("day"), "fraud_flag", *ATTRIBUTES)
    segment = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("segment")) for a in ATTRIBUTES]))
    counts = dated.select("day", "fraud_flag", segment).where("segment is not null").groupBy("attribute", "segment", "day")
    counts = counts.agg(F.count(F.lit(1)).alias("transaction_count"), F.count_if("fraud_flag").alias("fraud_count"))
    measures = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("observed")) for m in ("transaction_count", "fraud_count")]))
    counts = counts.select("attribute", "segment", "day", measures)

    series = ["attribute", "segment", "measure"]
    large = counts.groupBy(*series).agg(F.sum("observed").alias("all")).where(F.col("all") >= least_expected * DAYS).drop("all")
    span = dated.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    every_day = large.crossJoin(F.broadcast(span)).select(*series, F.explode(F.sequence("first", "last")).alias("day"))  # one row of bounds
    filled = every_day.join(counts, [*series, "day"], "left").withColumn("observed", F.coalesce("observed", F.lit(0)))

    whole = F.col("observed").cast("decimal(18,0)")
    before = Window.partitionBy(*series).orderBy("day").rowsBetween(-DAYS, -1)
    sums = filled.withColumns({"days": F.count("day").over(before), "s": F.sum(whole).over(before), "q": F.sum(whole * whole).over(before)})
    spread = DAYS * F.col("q") - F.col("s") * F.col("s")  # 28 * 27 times the variance
    limit = Fraction(str(deviations)) ** 2
    off = DAYS * whole - F.col("s")
    found = sums.where((F.col("days") == DAYS) & (F.col("s") >= least_expected * DAYS))
    return found.select(
        "day",
        *series,
        "observed",
        (F.col("s").cast("double") / DAYS).alias("expected"),
        F.sqrt(spread.cast("double") / (DAYS * (DAYS - 1))).alias("deviation"),
        (off * off * (limit.denominator * (DAYS - 1)) > spread * (limit.numerator * DAYS)).alias("is_anomaly"),
    )
