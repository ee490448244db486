"""Approximate amount percentiles of any range of days, from one stored sketch for each day.

A day's amounts are summarised once, in a mergeable KLL sketch of a fixed size.  The percentiles of a
range of days come from the merged sketches of its days, so a new day or another range never reads the
transactions again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch size; ranks are then off by about 0.3 % of the amounts, also after merging.
SKETCH_SIZE = 1000


def daily_summaries(table: DataFrame) -> DataFrame:
    """day, amount_count and sketch of the non-null amounts of each calendar day that has any."""
    dated = table.select(F.to_date("timestamp").alias("day"), F.col("amount_inr").cast("double").alias("amount")).dropna()
    return dated.groupBy("day").agg(F.count("amount").alias("amount_count"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch"))


def rolling_quantiles(summaries: DataFrame, days: int, probabilities: Sequence[float]) -> DataFrame:
    """One row per day and probability: day, probability, amount_count and amount.

    A row covers its own day and the ``days - 1`` calendar days before it.
    """
    covered = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    covered = covered.join(summaries.select("day"), "day", "left_semi")
    merged = covered.groupBy("day").agg(F.sum("amount_count").alias("amount_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.struct(p.alias("probability"), "amount_count", F.kll_sketch_get_quantile_double("sketch", p).alias("amount")) for p in map(F.lit, map(float, probabilities))]
    return merged.select("day", F.inline(F.array(*quantiles)))
