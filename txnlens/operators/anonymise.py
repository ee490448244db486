"""A release of transactions in which no one stands out by a rare combination of attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators.features import amount_category
from txnlens.runtime import new_run_dir, stage

#: Attributes that could identify a payment, in order; the last are given up first.
IDENTIFYING = ("transaction_type", "merchant_category", "sender_state", "month", "sender_age_group", "sender_bank", "device_type")


def _same(left: DataFrame, right: DataFrame, columns: dict[str, str]):
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in columns.items()])


def anonymised_release(table: DataFrame, least: int = 10) -> DataFrame:
    """The identifying columns, amount_category and fraud_flag of each transaction that can be released.

    From the last identifying column to the first, rows whose combination occurs in fewer than ``least``
    rows lose their value there.  Rows that are still too rare in the end are left out.

    Rows with the same combination always share their fate.  So the steps run over the distinct
    combinations and their counts, and the transactions are read again only to take over the outcome.
    """
    work = new_run_dir(table.sparkSession, "anonymise")
    month = F.trunc("timestamp", "month").alias("month")
    rows = table.select(*[month if c == "month" else F.col(c) for c in IDENTIFYING], amount_category(F.col("amount_inr").cast("double")).alias("amount_category"), "fraud_flag")
    now = {f"now_{c}": c for c in IDENTIFYING}
    found = rows.groupBy(*IDENTIFYING).agg(F.count(F.lit(1)).alias("n")).select("*", *[F.col(c).alias(k) for k, c in now.items()])
    for step, column in enumerate([*reversed(now), None]):
        found = stage(found, f"{work}/step_{step}")
        sums = found.groupBy(*[F.col(k).alias(c) for k, c in now.items()]).agg(F.sum("n").alias("together"))
        joined = found.join(sums, _same(found, sums, now))
        enough = F.col("together") >= least
        if column is None:
            found = joined.where(enough).select(*[found[c] for c in IDENTIFYING], *now)
        else:
            found = joined.select(*[found[c] for c in IDENTIFYING], "n", *[F.when(enough, F.col(k)).alias(k) if k == column else F.col(k) for k in now])
    found = stage(found, f"{work}/released")
    released = rows.join(found, _same(rows, found, {c: c for c in IDENTIFYING}))
    return released.select(*[F.col(k).alias(c) for k, c in now.items()], "amount_category", "fraud_flag")
