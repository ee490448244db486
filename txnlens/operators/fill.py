"""Forward-then-backward fill of nulls along a global row order, without a global window.

A window ordered over the whole table runs in one task.  Instead the table is range
partitioned on the order (Spark samples the keys, so a burst of rows in one period is split
across tasks), each range is filled by a window partitioned on the range, and the values
that must cross a range boundary -- the last non-null value of every earlier range and the
first non-null value of every later range -- come from a one-row-per-range summary that is
broadcast back.  The summary has as many rows as there are ranges, a bound fixed by the
caller, not by the data.  Rows still tied on every order column are put in a fixed order by
their remaining columns, so a retried task reproduces the same result and rows that are
still tied are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.runtime import new_run_dir, stage


def fill_forward_backward(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    *,
    ranges: int | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` from the last earlier non-null value, else the next later one.

    ``order_by`` names the columns giving the row order, each ascending with nulls first.  A column
    without any non-null value stays null.  Other columns and the column order are unchanged.
    """
    if not columns:
        return df
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    original = df.columns
    keys = [*order_by, *[c for c in original if c not in order_by]]
    sort = [F.col(c).asc_nulls_first() for c in keys]
    # Range bounds come from a sample, so the ranged rows are written once and read twice.
    ranged = stage(df.repartitionByRange(n, *sort).withColumn("_range", F.spark_partition_id()), f"{new_run_dir(spark, 'fill')}/ranged")
    # Both fills use growing frames (linear); a frame running to the partition's end would be
    # recomputed for every row.
    before = Window.partitionBy("_range").orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reverse = [F.col(c).desc_nulls_last() for c in keys]
    after = Window.partitionBy("_range").orderBy(*reverse).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    position = F.struct(*[F.col(c) for c in keys])  # struct order: field by field, nulls first
    summary_aggs = []
    for c in columns:
        present = F.when(F.col(c).isNotNull(), position)
        summary_aggs.append(F.min_by(F.col(c), present).alias(f"_first_{c}"))
        summary_aggs.append(F.max_by(F.col(c), present).alias(f"_last_{c}"))
    summary = ranged.groupBy("_range").agg(*summary_aggs)
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    carries = summary.select(
        "_range",
        *[F.last(f"_last_{c}", ignorenulls=True).over(prior).alias(f"_carry_in_{c}") for c in columns],
        *[F.first(f"_first_{c}", ignorenulls=True).over(later).alias(f"_carry_back_{c}") for c in columns],
    )
    filled = ranged.join(F.broadcast(carries), "_range", "left")
    out = []
    for c in original:
        if c in columns:
            value = F.coalesce(
                F.col(c),
                F.last(F.col(c), ignorenulls=True).over(before),
                F.col(f"_carry_in_{c}"),
                F.last(F.col(c), ignorenulls=True).over(after),
                F.col(f"_carry_back_{c}"),
            )
            out.append(value.alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out)
