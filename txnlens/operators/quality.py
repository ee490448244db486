"""Profiles, validation gates and constraint checks.

Every check is one aggregate over the table (a partial aggregate per task, then a tiny final
merge), returned as a small DataFrame.  Gates that decide whether a job goes on read their
one row with ``first()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.schema import STORED_TEXT_LIMITS


def _null_like(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_completeness(df: DataFrame) -> DataFrame:
    """Row count and the non-null counts of id, time, type, amount and flag."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("transaction_id").alias("id_count"),
        F.count("timestamp").alias("timestamp_count"),
        F.count("transaction_type").alias("type_count"),
        F.count("amount_inr").alias("amount_count"),
        F.count("fraud_flag").alias("fraud_count"),
    )


def profile_repeated_ids(df: DataFrame, id_column: str = "transaction_id") -> DataFrame:
    """Ids that occur on two or more rows, with their row count; null ids never appear."""
    return (
        df.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def profile_amount_range(df: DataFrame, column: str = "amount_inr") -> DataFrame:
    """Smallest, largest and unrounded mean amount."""
    return df.agg(
        F.min(column).alias("min_amount"),
        F.max(column).alias("max_amount"),
        F.try_divide(F.sum(column).cast("double"), F.count(column)).alias("avg_amount"),
    )


def profile_time_range(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Earliest and latest transaction time."""
    return df.agg(F.min(column).alias("first_transaction"), F.max(column).alias("last_transaction"))


def find_sigma_outliers(df: DataFrame, column: str = "amount_inr", threshold: float = 3.0) -> DataFrame:
    """Rows strictly beyond ``threshold`` sample standard deviations from the mean amount.

    The mean and deviation are one aggregate row broadcast to every row.  Nothing is
    returned when the deviation is zero or undefined.
    """
    v = F.col(column).cast("double")
    stats = df.agg(F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd"))
    joined = df.crossJoin(F.broadcast(stats))
    far = (v < F.col("_mean") - threshold * F.col("_sd")) | (v > F.col("_mean") + threshold * F.col("_sd"))
    return joined.where((F.col("_sd") > 0) & far).select(*df.columns)


def validate_extract(df: DataFrame) -> DataFrame:
    """One row: row_count, column_count, passed (at least one row and one column)."""
    ncols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(ncols).cast("int").alias("column_count"),
        ((F.col("row_count") >= 1) & F.lit(ncols >= 1)).alias("passed"),
    )


def _null_cells(df: DataFrame) -> Column:
    total = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        total = total + F.count_if(_null_like(F.col(f.name), f.dataType))
    return total


def type_changes(original: DataFrame, transformed: DataFrame) -> dict[str, tuple[str, str]]:
    """Columns in both tables whose Spark type name changed: name -> (original, transformed)."""
    a = {f.name: f.dataType.simpleString() for f in original.schema.fields}
    b = {f.name: f.dataType.simpleString() for f in transformed.schema.fields}
    return {c: (a[c], b[c]) for c in a if c in b and a[c] != b[c]}


def validate_transform(original: DataFrame, transformed: DataFrame, min_retention: float = 0.5) -> DataFrame:
    """Compare a table before and after cleaning; pass when enough rows survive.

    Both sides are one aggregate row (counts and null cells); the type changes come from the
    schemas.  retention_rate is 0 for an empty original.
    """
    changes = type_changes(original, transformed)
    entries = []
    for name in sorted(changes):
        entries += [F.lit(name), F.struct(F.lit(changes[name][0]).alias("original"), F.lit(changes[name][1]).alias("transformed"))]
    changed = (
        F.create_map(*entries)
        if entries
        else F.create_map().cast("map<string,struct<original:string,transformed:string>>")
    )
    a = original.agg(F.count(F.lit(1)).alias("original_rows"), _null_cells(original).alias("missing_values_original"))
    b = transformed.agg(F.count(F.lit(1)).alias("transformed_rows"), _null_cells(transformed).alias("missing_values_transformed"))
    retention = F.coalesce(F.try_divide(F.col("transformed_rows"), F.col("original_rows")), F.lit(0.0)).cast("double")
    return a.crossJoin(b).select(
        "original_rows",
        "transformed_rows",
        retention.alias("retention_rate"),
        F.lit(len(original.columns)).cast("int").alias("original_columns"),
        F.lit(len(transformed.columns)).cast("int").alias("transformed_columns"),
        "missing_values_original",
        "missing_values_transformed",
        changed.alias("data_types_changed"),
        ((retention >= min_retention) & (F.col("transformed_rows") > 0)).alias("validation_passed"),
    )


# Key fields a loaded table must not have entirely missing.
LOAD_KEY_COLUMNS = ("transaction_id", "timestamp", "amount_inr")


def validate_load(df: DataFrame, required: Sequence[str] = LOAD_KEY_COLUMNS) -> DataFrame:
    """One row: row_count, the required columns that are absent, and the verdict.

    Fails when the table is empty or a present required column holds only nulls.
    """
    present = [c for c in required if c in df.columns]
    absent = [c for c in required if c not in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"_n_{c}") for c in present])
    ok = F.col("row_count") > 0
    for c in present:
        ok = ok & (F.col(f"_n_{c}") > 0)
    absent_col = F.array(*[F.lit(c) for c in absent]) if absent else F.array().cast("array<string>")
    return agg.select("row_count", absent_col.alias("absent_columns"), ok.alias("passed"))


def check_constraints(df: DataFrame, limits: dict[str, int] = STORED_TEXT_LIMITS, id_column: str = "transaction_id") -> DataFrame:
    """(rule, violations) for the stored table's declared constraints, zeros included.

    Rules: id and timestamp not null, id unique (rows whose id occurs on another row), and a
    maximum text length per column.  The per-row rules are one aggregate; uniqueness adds a
    grouped count on the id, then a sum of the counts above one.
    """
    row_rules = [
        ("transaction_id_not_null", F.count_if(F.col(id_column).isNull())),
        ("timestamp_not_null", F.count_if(F.col("timestamp").isNull())),
    ]
    for c, limit in limits.items():
        if c in df.columns:
            row_rules.append((f"max_length_{c}", F.count_if(F.length(F.col(c)) > limit)))
    per_row = df.agg(*[e.cast("bigint").alias(f"_r{i}") for i, (_, e) in enumerate(row_rules)])
    repeated = (
        df.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("_unique"))
    )
    names = [name for name, _ in row_rules]
    entries = [F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("violations")) for i, n in enumerate(names[:2])]
    entries.append(F.struct(F.lit("transaction_id_unique").alias("rule"), F.col("_unique").alias("violations")))
    entries += [F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("violations")) for i, n in enumerate(names) if i >= 2]
    return per_row.crossJoin(repeated).select(F.inline(F.array(*entries)))


# Thresholds of the raw-data quality gate.
MAX_NULL_PERCENTAGE = 5.0
MIN_RECORD_COUNT = 1000
DUPLICATE_THRESHOLD = 0.1


def quality_gate(
    df: DataFrame,
    max_null_percentage: float = MAX_NULL_PERCENTAGE,
    min_record_count: int = MIN_RECORD_COUNT,
    duplicate_threshold: float = DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Three checks (check_name, observed, threshold, passed) on null share, size and copies.

    One shuffle: rows are grouped on every column (partial aggregate first, so heavy copies
    collapse map-side), and the group counts give the row count, the distinct row count and
    every column's null count in one small final aggregate.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[
            F.coalesce(F.sum(F.when(_null_like(F.col(c), types[c]), F.col("_n"))), F.lit(0)).alias(f"_nc{i}")
            for i, c in enumerate(df.columns)
        ],
    )
    worst = F.greatest(*[F.col(f"_nc{i}") for i in range(len(df.columns))]) if len(df.columns) > 1 else F.col("_nc0")
    null_share = F.coalesce(F.try_divide(worst, F.col("_rows")) * 100, F.lit(0.0)).cast("double")
    dup_share = F.coalesce(F.try_divide(F.col("_rows") - F.col("_distinct"), F.col("_rows")), F.lit(0.0)).cast("double")
    rows = F.col("_rows").cast("double")
    entries = F.array(
        F.struct(F.lit("max_null_percentage").alias("check_name"), null_share.alias("observed"),
                 F.lit(float(max_null_percentage)).alias("threshold"), (null_share <= max_null_percentage).alias("passed")),
        F.struct(F.lit("min_record_count").alias("check_name"), rows.alias("observed"),
                 F.lit(float(min_record_count)).alias("threshold"), (rows >= min_record_count).alias("passed")),
        F.struct(F.lit("duplicate_threshold").alias("check_name"), dup_share.alias("observed"),
                 F.lit(float(duplicate_threshold)).alias("threshold"), (dup_share <= duplicate_threshold).alias("passed")),
    )
    return totals.select(F.inline(entries))
