"""Numbering the rows of a large table along an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.runtime import stage

#: ``monotonically_increasing_id`` keeps the partition above this bit and the row's place below it.
PLACE_BITS = 33


def numbered(df: DataFrame, order: list[Column], path: str, name: str) -> DataFrame:
    """``df`` with each row's place along ``order``, from 0, in a new column ``name``.

    The sort deals rows out by ranges of the order, so equal leading keys spread over tasks; a
    window over the whole table would take one.  Rows are numbered within their range while they are
    written to ``path``; how many rows lie in earlier ranges comes from one row per range.
    """
    place = F.col(name)
    rows = stage(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()), path)
    sizes = rows.groupBy(F.shiftright(place, PLACE_BITS).alias("_range")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    joined = rows.join(F.broadcast(starts), F.shiftright(place, PLACE_BITS) == F.col("_range"))
    return joined.select(*df.columns, (place.bitwiseAND((1 << PLACE_BITS) - 1) + F.col("_start")).alias(name))
