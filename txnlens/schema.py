"""Canonical schemas and column roles of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen input columns of a transaction record, in file order.
INPUT_COLUMNS = (
    "transaction_id",
    "timestamp",
    "transaction_type",
    "merchant_category",
    "amount_inr",
    "transaction_status",
    "sender_age_group",
    "receiver_age_group",
    "sender_state",
    "sender_bank",
    "receiver_bank",
    "device_type",
    "network_type",
    "fraud_flag",
)

# Calendar columns stored beside the input columns.
STORED_CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "is_weekend")

# Columns added by feature derivation, in output order.
DERIVED_COLUMNS = (
    "month",
    "quarter",
    "year",
    "amount_category",
    "log_amount",
    "age_group_interaction",
    "same_bank_transfer",
)

# Declared maximum text lengths of the stored table, in characters.
STORED_TEXT_LIMITS = {
    "transaction_id": 20,
    "transaction_type": 50,
    "merchant_category": 50,
    "transaction_status": 20,
    "sender_age_group": 20,
    "receiver_age_group": 20,
    "sender_state": 50,
    "sender_bank": 50,
    "receiver_bank": 50,
    "device_type": 50,
    "network_type": 50,
    "day_of_week": 20,
}

KEY_COLUMNS = ("transaction_id", "timestamp")
FLAG_COLUMNS = ("fraud_flag", "is_weekend")

# Raw records as read from landed CSV or JSON: amount as double, flag as boolean, time as text.
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "amount_inr" else T.BooleanType() if c == "fraud_flag" else T.StringType())
        for c in INPUT_COLUMNS
    ]
)

# The typed stored table (input columns plus the stored calendar columns).
STORED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount_inr", T.DecimalType(10, 2)),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("sender_age_group", T.StringType()),
        T.StructField("receiver_age_group", T.StringType()),
        T.StructField("sender_state", T.StringType()),
        T.StructField("sender_bank", T.StringType()),
        T.StructField("receiver_bank", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("fraud_flag", T.BooleanType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.CharType, T.VarcharType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_timestamp(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def is_amount_column(name: str, dtype: T.DataType) -> bool:
    """Numeric columns whose name mentions an amount, in any case."""
    return is_numeric(dtype) and "amount" in name.lower()
