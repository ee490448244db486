"""Database-style views over the stored transaction table.

Conventions (unlike the reports in ``reports``):

* a null key forms its own group and every count is a row count;
* ``A`` is the amount rounded per row to a whole number, halves away from zero;
* fraud is ``sum(cast(fraud_flag as int))``, null when every flag of a group is null;
* rates are rounded exactly, halves away from zero, with integer arithmetic;
* descending order and ranks treat null as the largest value.

Every view is a grouped aggregate over a few low-cardinality keys, so the shuffle carries only
partial aggregates.  Ranks and running totals are windows over the aggregated rows (dozens of
rows), never over the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.rounding import exact_ratio_round, round_whole_half_away


def _a() -> Column:
    return round_whole_half_away(F.col("amount_inr"))


def _fraud() -> Column:
    return F.sum(F.col("fraud_flag").cast("int"))


def _keys_asc(keys) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def _count_view(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("transaction_count"))
    return agg.orderBy(F.col("transaction_count").desc_nulls_first(), *_keys_asc(keys))


def _fraud_view(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_transactions"), _fraud().alias("fraud_transactions"))
    return agg.orderBy(F.col("fraud_transactions").desc_nulls_first(), *_keys_asc(keys))


def _risk(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _fraud().alias("total_frauds"),
        F.count(F.col("fraud_flag")).alias("_flags"),
    )
    rate = exact_ratio_round(F.col("total_frauds") * 100, F.col("_flags"), 2)
    return agg.select(*keys, "total_transactions", "total_frauds", rate.alias("fraud_rate_percentage"))


def _ranked(df: DataFrame, keys: tuple[str, ...], measure: str, rank_name: str) -> DataFrame:
    # global window over the aggregated groups only
    w = Window.orderBy(F.col(measure).desc_nulls_first())
    return df.withColumn(rank_name, F.rank().over(w)).orderBy(F.col(rank_name), *_keys_asc(keys))


def peak_hours(df: DataFrame) -> DataFrame:
    """Row count per stored hour of day, busiest first."""
    return _count_view(df, ("hour_of_day",))


def day_of_week_trends(df: DataFrame) -> DataFrame:
    """Row count per stored weekday name, busiest first."""
    return _count_view(df, ("day_of_week",))


def sender_vs_receiver(df: DataFrame) -> DataFrame:
    """Row count per directed (sender bank, receiver bank) pair, busiest first."""
    return _count_view(df, ("sender_bank", "receiver_bank"))


def bank_preferences(df: DataFrame) -> DataFrame:
    """The bank-pair counts, published under a second name."""
    return sender_vs_receiver(df)


def age_group(df: DataFrame) -> DataFrame:
    """Row count per (sender age band, receiver age band), busiest first."""
    return _count_view(df, ("sender_age_group", "receiver_age_group"))


def sender_state_transactions(df: DataFrame) -> DataFrame:
    """Row count per sender state, busiest first."""
    return _count_view(df, ("sender_state",))


def network_type_analysis(df: DataFrame) -> DataFrame:
    """Row count per network type, busiest first."""
    return _count_view(df, ("network_type",))


def fraud_transaction_type(df: DataFrame) -> DataFrame:
    """Rows and fraud rows per payment type, most fraud first."""
    return _fraud_view(df, ("transaction_type",))


def fraud_merchant_category(df: DataFrame) -> DataFrame:
    """Rows and fraud rows per merchant category, most fraud first."""
    return _fraud_view(df, ("merchant_category",))


def fraud_device_type(df: DataFrame) -> DataFrame:
    """Rows and fraud rows per (device, network) pair, most fraud first."""
    return _fraud_view(df, ("device_type", "network_type"))


def hour_of_day_trends(df: DataFrame) -> DataFrame:
    """Money, rows, share of money and running row count per stored hour (null hour last)."""
    agg = df.groupBy("hour_of_day").agg(
        F.sum(_a()).alias("total_amount"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    grand = F.sum("total_amount").over(Window.partitionBy())
    running = F.sum("total_transactions").over(
        Window.orderBy(F.col("hour_of_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    share = exact_ratio_round(F.col("total_amount"), grand, 4, divide_by=100)
    out = agg.select(
        "hour_of_day",
        "total_amount",
        "total_transactions",
        share.alias("percentage_of_total_amount"),
        running.cast("bigint").alias("cumulative_transactions"),
    )
    return out.orderBy(F.col("hour_of_day").asc_nulls_last())


def sender_state_bank_amount(df: DataFrame) -> DataFrame:
    """Sender banks ranked within each state by money sent (groups with a positive total)."""
    agg = df.groupBy("sender_state", "sender_bank").agg(F.sum(_a()).alias("total_amount")).where(F.col("total_amount") > 0)
    w = Window.partitionBy("sender_state").orderBy(F.col("total_amount").desc_nulls_first())
    return agg.withColumn("rank_in_state", F.rank().over(w)).orderBy(
        F.col("sender_state").asc_nulls_last(), "rank_in_state", F.col("sender_bank").asc_nulls_last()
    )


def device_network_usage(df: DataFrame) -> DataFrame:
    """Fraud rate per (device, network) pair, ranked by risk."""
    keys = ("device_type", "network_type")
    return _ranked(_risk(df, keys), keys, "fraud_rate_percentage", "fraud_risk_rank")


def device_network_usage_unranked(df: DataFrame) -> DataFrame:
    """Fraud rate per (device, network) pair, riskiest first, without the rank column."""
    keys = ("device_type", "network_type")
    return _risk(df, keys).orderBy(F.col("fraud_rate_percentage").desc_nulls_first(), *_keys_asc(keys))


def sender_age_group(df: DataFrame) -> DataFrame:
    """Fraud rate per sender age band, ranked by risk."""
    keys = ("sender_age_group",)
    return _ranked(_risk(df, keys), keys, "fraud_rate_percentage", "fraud_risk_rank")


def merchant_transaction_amount(df: DataFrame) -> DataFrame:
    """Per category, count and mean rounded amount of rows above the overall mean rounded amount.

    The mean is a one-row aggregate joined to every row (a broadcast of one row).  The
    comparison ``amount > sum(A) / count(A)`` is made exactly as ``amount * count(A) > sum(A)``.
    """
    stats = df.agg(F.sum(_a()).alias("_sum_a"), F.count(_a()).alias("_n_a"))
    above = df.crossJoin(F.broadcast(stats)).where(
        (F.col("_n_a") > 0) & (F.col("amount_inr") * F.col("_n_a") > F.col("_sum_a"))
    )
    agg = above.groupBy("merchant_category").agg(
        F.avg(_a()).cast("double").alias("avg_amount"), F.count(F.lit(1)).alias("total_transactions")
    )
    return agg.orderBy(F.col("avg_amount").desc_nulls_first(), F.col("merchant_category").asc_nulls_last())


def weekday_vs_weekend(df: DataFrame) -> DataFrame:
    """Rows, money, mean money and fraud for weekday, weekend and unknown days."""
    agg = df.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(_a()).alias("total_amount"),
        F.count(_a()).alias("_n_a"),
        _fraud().alias("fraud_transactions"),
    )
    return agg.select(
        "is_weekend",
        "total_transactions",
        "total_amount",
        exact_ratio_round(F.col("total_amount"), F.col("_n_a"), 2).alias("avg_transaction_amount"),
        "fraud_transactions",
        exact_ratio_round(F.col("fraud_transactions") * 100, F.col("total_transactions"), 2).alias("fraud_rate_percentage"),
    ).orderBy(F.col("is_weekend").asc_nulls_last())


def high_risk_merchant_categories(df: DataFrame) -> DataFrame:
    """Merchant categories ranked by the share of their rounded money that was fraudulent."""
    agg = df.groupBy("merchant_category").agg(
        F.sum(_a()).alias("total_amount"),
        _fraud().alias("total_fraud_transactions"),
        F.sum(F.when(F.col("fraud_flag"), F.col("amount_inr"))).alias("_fraud_amount"),
    )
    cents = F.coalesce(F.col("_fraud_amount"), F.lit(0)) * 100
    share = exact_ratio_round(cents, F.col("total_amount"), 2)
    out = agg.select("merchant_category", "total_amount", "total_fraud_transactions", share.alias("fraud_amount_percentage"))
    return _ranked(out, ("merchant_category",), "fraud_amount_percentage", "risk_rank")


# Published view names and the functions behind them.
VIEWS = {
    "peak_hours": peak_hours,
    "day_of_week_trends": day_of_week_trends,
    "sender_vs_receiver": sender_vs_receiver,
    "fraud_transaction_type": fraud_transaction_type,
    "fraud_merchant_category": fraud_merchant_category,
    "fraud_device_type": fraud_device_type,
    "age_group": age_group,
    "bank_preferences": bank_preferences,
    "sender_state_transactions": sender_state_transactions,
    "network_type_analysis": network_type_analysis,
    "hour_of_day_trends": hour_of_day_trends,
    "sender_state_bank_amount": sender_state_bank_amount,
    "device_network_usage": device_network_usage,
    "merchant_transaction_amount": merchant_transaction_amount,
    "weekday_vs_weekend": weekday_vs_weekend,
    "sender_age_group": sender_age_group,
    "high_risk_merchant_categories": high_risk_merchant_categories,
    "device_network_usage_unranked": device_network_usage_unranked,
}

# The six views a load publishes for dashboards: published name -> view function.
DASHBOARD_VIEWS = {
    "peak_hours": peak_hours,
    "day_of_week_trends": day_of_week_trends,
    "fraud_transaction_type": fraud_transaction_type,
    "fraud_merchant_category": fraud_merchant_category,
    "sender_state_transactions": sender_state_transactions,
    "device_network_usage": device_network_usage_unranked,
}
