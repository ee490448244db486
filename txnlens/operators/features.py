"""Derived columns: calendar parts, amount band, log amount, age pair and same-bank flag.

All features are row-wise projections, computed in one ``withColumns`` inside the scan's
generated code.  A feature is added only when its input columns exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds (inclusive) of the amount bands, smallest first; larger amounts are 'Very Large'.
AMOUNT_BANDS = (("Small", 100), ("Medium", 1000), ("Large", 10000))
TOP_BAND = "Very Large"


def amount_category(amount: Column) -> Column:
    """'Small' (0, 100], 'Medium' (100, 1000], 'Large' (1000, 10000], 'Very Large' above.

    Zero, negative and null amounts get no band.
    """
    expr = F.when(amount <= 0, F.lit(None).cast("string"))
    for name, upper in AMOUNT_BANDS:
        expr = expr.when(amount <= upper, F.lit(name))
    return expr.when(amount > AMOUNT_BANDS[-1][1], F.lit(TOP_BAND))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour_of_day, day_of_week (English name), is_weekend, month, quarter, year.

    A null time gives null parts, except ``is_weekend`` which is false.
    """
    return {
        "hour_of_day": F.hour(ts).cast("int"),
        "day_of_week": F.date_format(ts, "EEEE"),
        "is_weekend": F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False)),
        "month": F.month(ts).cast("int"),
        "quarter": F.quarter(ts).cast("int"),
        "year": F.year(ts).cast("int"),
    }


def derive_features(df: DataFrame) -> DataFrame:
    """Add or recompute the derived columns whose inputs exist.

    Existing calendar columns are replaced in place; new columns are appended in the order
    month, quarter, year, amount_category, log_amount, age_group_interaction,
    same_bank_transfer.
    """
    cols = set(df.columns)
    new: dict[str, Column] = {}
    if "timestamp" in cols:
        new.update(calendar_columns(F.col("timestamp")))
    if "amount_inr" in cols:
        amount = F.col("amount_inr").cast("double")
        new["amount_category"] = amount_category(amount)
        new["log_amount"] = F.when(amount > -1, F.log1p(amount)).cast("double")
    if {"sender_age_group", "receiver_age_group"} <= cols:
        new["age_group_interaction"] = F.concat(F.col("sender_age_group"), F.lit("_to_"), F.col("receiver_age_group"))
    if {"sender_bank", "receiver_bank"} <= cols:
        new["same_bank_transfer"] = F.coalesce(F.col("sender_bank") == F.col("receiver_bank"), F.lit(False))
    return df.withColumns(new) if new else df
