"""Cleaning rules for raw and stored transactions.

Each rule is a ``DataFrame -> DataFrame`` function and ``clean_table`` chains them in a fixed
order: remove exact copies, handle missing values, parse timestamps, normalise text, parse
flags, drop amount outliers.  Rules choose their columns from the schema, so they work on any
table, not only the transaction tables.

Statistics (medians, quartiles, mean and deviation) come from distributed aggregates; the
values computed are joined to the rows as literals or a one-row broadcast, never by pulling
rows to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.functions.parsing import parse_flag_lenient, parse_timestamp_text
from txnlens.functions.text import strip_upper
from txnlens.operators.fill import fill_forward_backward
from txnlens.operators.quantiles import exact_median, exact_quantiles
from txnlens.runtime import new_run_dir, stage
from txnlens.schema import FLAG_COLUMNS, KEY_COLUMNS, is_amount_column, is_numeric, is_text, is_timestamp

log = logging.getLogger(__name__)

# Columns holding event or update times that arrive as text and are parsed.
TIMESTAMP_TEXT_COLUMNS = ("timestamp", "created_at", "updated_at")

# Default row order for forward/backward fill of raw landed transactions: landing time, then
# id, then the event-time text, each ascending with nulls first.
RAW_FILL_ORDER = ("landed_at", "transaction_id", "timestamp")


def _nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


# ----------------------------------------------------------------------------- duplicates


def dedup_exact(df: DataFrame, counts: tuple[Observation, Observation] | None = None) -> DataFrame:
    """Keep one copy of rows equal in every column (null equals null, NaN equals NaN).

    Text is compared exactly, so rows differing only in case or padding both stay.  Spark
    plans this as a hash aggregate with a map-side partial step, so a group of copies holding
    a third of the table collapses before the shuffle.  With ``counts`` the input and output
    row counts (metric ``rows``) are recorded by the first action that runs the plan.
    """
    if counts is None:
        return df.dropDuplicates()
    before, after = counts
    counted = df.observe(before, F.count(F.lit(1)).alias("rows"))
    return counted.dropDuplicates().observe(after, F.count(F.lit(1)).alias("rows"))


def drop_repeated_ids(df: DataFrame, id_column: str = "transaction_id") -> DataFrame:
    """Delete every row whose non-null id occurs more than once; null ids stay.

    The repeated ids are found with a grouped count (partial aggregate, then shuffle on the
    id) and removed with a left anti join, which Spark plans as a sort-merge or, when the
    repeated ids are few, a broadcast join; adaptive execution splits a skewed id.
    """
    repeated = df.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where(F.col("count") > 1).select(id_column)
    return df.join(repeated, on=id_column, how="left_anti").select(*df.columns)


def drop_null_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``keys`` that exist; blank text is not null."""
    present = [k for k in keys if k in df.columns]
    return df.dropna(subset=present) if present else df


# ----------------------------------------------------------------------------- missing values


def fill_amount_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null (and NaN) amounts with zero of the column's own type."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    targets = list(columns) if columns is not None else [c for c, t in types.items() if is_amount_column(c, t)]
    return df.withColumns({c: F.coalesce(_nan_to_null(F.col(c), types[c]), F.lit(0).cast(types[c])) for c in targets}) if targets else df


def fill_text_unknown(
    df: DataFrame, exclude: Sequence[str] = ("transaction_id", "timestamp", "fraud_flag"), value: str = "Unknown"
) -> DataFrame:
    """Replace null text with ``Unknown`` in every text column not excluded; blanks stay."""
    targets = [f.name for f in df.schema.fields if is_text(f.dataType) and f.name not in exclude]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in targets}) if targets else df


def fill_numeric_median(df: DataFrame, columns: Sequence[str], *, stats_source: DataFrame | None = None) -> DataFrame:
    """Cast ``columns`` to double and fill their nulls with the exact median of their values.

    The median comes from the distributed histogram search in ``quantiles``; a column with no
    values stays null.  ``stats_source`` (default ``df``) is the table the medians are read from.
    """
    source = df if stats_source is None else stats_source
    fills = {}
    for c in columns:
        median = exact_median(source, c)
        value = F.col(c).cast("double")
        fills[c] = F.coalesce(value, F.lit(median).cast("double")) if median is not None else value
    return df.withColumns(fills) if fills else df


def profile_nulls(df: DataFrame) -> DataFrame:
    """(column_name, null_count, null_percentage) for every column holding a null.

    NaN counts as null; empty text does not.  One aggregate over the table, then the one-row
    result is unpivoted.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_nan_to_null(F.col(c), types[c]).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    )
    rows = counts.select("_rows", F.inline(entries))
    return rows.where(F.col("null_count") > 0).select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") / F.col("_rows") * 100).cast("double").alias("null_percentage"),
    )


@dataclass
class MissingValuePlan:
    """Which rule handles each column: keys, amounts, text, numbers, flags, fills."""

    keys: list[str] = field(default_factory=list)
    amounts: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    numbers: list[str] = field(default_factory=list)
    flags: list[str] = field(default_factory=list)
    fills: list[str] = field(default_factory=list)


def plan_missing_values(df: DataFrame, amount_columns: Sequence[str] | None = None) -> MissingValuePlan:
    """Assign each column the first matching rule: key, amount, text, number, flag, fill."""
    plan = MissingValuePlan()
    for f in df.schema.fields:
        c, t = f.name, f.dataType
        if c in KEY_COLUMNS:
            plan.keys.append(c)
        elif (amount_columns is not None and c in amount_columns) or (amount_columns is None and is_amount_column(c, t)):
            plan.amounts.append(c)
        elif c in FLAG_COLUMNS:
            plan.flags.append(c)
        elif is_text(t):
            plan.text.append(c)
        elif is_numeric(t):
            plan.numbers.append(c)
        elif is_timestamp(t) or not isinstance(t, T.BooleanType):
            plan.fills.append(c)
        else:
            plan.flags.append(c)
    return plan


def handle_missing(
    df: DataFrame,
    *,
    order_by: Sequence[str] | None = None,
    amount_columns: Sequence[str] | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Apply the missing-value rules column by column.

    Rows missing a key (``transaction_id``, ``timestamp``) are dropped first.  Then null or
    NaN amounts become 0, null text becomes ``Unknown``, other numbers become doubles filled
    with their exact median, and timestamps take the last earlier non-null value, else the
    next later one, in ``order_by`` order.  Flags are left to ``coerce_booleans``.  With
    ``stage_dir`` the rows left after dropping keys are written there once, so the median
    passes and the fill read a short plan.
    """
    plan = plan_missing_values(df, amount_columns)
    kept = drop_null_keys(df, plan.keys)
    if stage_dir is not None and (plan.numbers or plan.fills):
        kept = stage(kept, stage_dir)
    out = fill_amount_zero(kept, plan.amounts)
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in plan.text}) if plan.text else out
    out = fill_numeric_median(out, plan.numbers, stats_source=kept) if plan.numbers else out
    if plan.fills:
        order = order_by if order_by is not None else _default_order(out)
        out = fill_forward_backward(out, plan.fills, order)
    return out


def _default_order(df: DataFrame) -> list[str]:
    cols = df.columns
    if "landed_at" in cols:
        return list(RAW_FILL_ORDER)
    order = [c for c in ("timestamp", "transaction_id") if c in cols]
    if not order:
        raise ValueError("forward fill needs an order: pass order_by")
    return order


# ----------------------------------------------------------------------------- types and text


def coerce_timestamps(df: DataFrame, columns: Sequence[str] = TIMESTAMP_TEXT_COLUMNS) -> DataFrame:
    """Parse text time columns into zone-less timestamps; text that does not parse becomes null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = {c: parse_timestamp_text(F.col(c)) for c in columns if c in types and is_text(types[c])}
    return df.withColumns(targets) if targets else df


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim white space and upper-case every text column, identifiers included."""
    targets = {f.name: strip_upper(F.col(f.name)) for f in df.schema.fields if is_text(f.dataType)}
    return df.withColumns(targets) if targets else df


def coerce_booleans(df: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Turn flag columns into never-null booleans; missing or unreadable values are false."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    targets = {c: parse_flag_lenient(F.col(c), types[c]) for c in columns if c in types}
    return df.withColumns(targets) if targets else df


# ----------------------------------------------------------------------------- outliers


def amount_columns_of(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_amount_column(f.name, f.dataType)]


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple[float, float] | None:
    """Exact interquartile fences of a column, or None when it has no values."""
    q1, q3 = exact_quantiles(df, column, [0.25, 0.75])
    if q1 is None:
        return None
    spread = q3 - q1 if q1 != q3 else 0.0
    return q1 - k * spread, q3 + k * spread


def filter_outliers_iqr(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Keep rows inside the exact interquartile fences of each amount column, in turn.

    Each column's fences come from the rows the previous column kept.  Null and NaN values
    are dropped.  A constant column keeps every non-null row.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for c in columns if columns is not None else amount_columns_of(df):
        fences = iqr_fences(out, c, k)
        value = _nan_to_null(F.col(c), types[c]).cast("double")
        if fences is None:
            out = out.where(F.lit(False))
        else:
            out = out.where(value.between(F.lit(fences[0]), F.lit(fences[1])))
    return out


def filter_outliers_zscore(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """Keep rows within ``threshold`` sample standard deviations of each amount column's mean.

    Null and NaN values are dropped; when the deviation is zero or undefined every non-null
    row is kept.  The statistics are a one-row aggregate broadcast to the rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for c in columns if columns is not None else amount_columns_of(df):
        value = _nan_to_null(F.col(c), types[c]).cast("double")
        stats = out.agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
        joined = out.crossJoin(F.broadcast(stats))
        keep = value.isNotNull() & (
            F.col("_sd").isNull() | (F.col("_sd") == 0) | (F.abs(value - F.col("_mean")) / F.col("_sd") < threshold)
        )
        out = joined.where(keep).select(*df.columns)
    return out


# ----------------------------------------------------------------------------- the full chain


def _null_profile_metrics(df: DataFrame) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_nan_to_null(F.col(c), types[c]).isNull()).alias(c) for c in df.columns
    ]


def _null_profile_frame(spark, metrics: dict, columns: Sequence[str]) -> DataFrame:
    rows = metrics.get("_rows") or 0
    data = [(c, int(metrics[c]), float(metrics[c]) / rows * 100) for c in columns if metrics.get(c)]
    return spark.createDataFrame(data, "column_name string, null_count bigint, null_percentage double")


@dataclass
class CleaningRun:
    """The cleaned table plus what the run recorded on the way."""

    table: DataFrame
    rows_in: int | None = None
    rows_after_dedup: int | None = None
    nulls_before_fill: DataFrame | None = None

    @property
    def duplicates_removed(self) -> int | None:
        if self.rows_in is None or self.rows_after_dedup is None:
            return None
        return self.rows_in - self.rows_after_dedup


def clean_table(
    df: DataFrame,
    *,
    work_dir: str | None = None,
    order_by: Sequence[str] | None = None,
    amount_columns: Sequence[str] | None = None,
) -> CleaningRun:
    """De-duplicate, handle missing values, parse, normalise and drop amount outliers.

    The order is fixed: ``dedup_exact``, ``handle_missing``, ``coerce_timestamps``,
    ``normalize_text``, ``coerce_booleans``, ``filter_outliers_iqr``.  Two intermediate
    tables are written under ``work_dir`` (default: a fresh folder under the checkpoint
    root): the de-duplicated rows that have their keys, and the rows before the outlier
    filter.  The statistics passes then read one column of a short plan instead of re-running
    the de-duplication shuffle.  The rows removed as copies and the null profile before
    filling are observed during the first write, at no extra scan, and kept on the returned
    :class:`CleaningRun`.
    """
    spark = df.sparkSession
    work = work_dir or new_run_dir(spark, "clean_table")
    rows_in, after_dedup = Observation("rows_in"), Observation("after_dedup")
    deduped = df.observe(rows_in, F.count(F.lit(1)).alias("rows")).dropDuplicates()
    deduped = deduped.observe(after_dedup, *_null_profile_metrics(deduped))
    plan = plan_missing_values(deduped, amount_columns)
    kept = stage(drop_null_keys(deduped, plan.keys), f"{work}/keys_present")

    run = CleaningRun(table=kept)
    run.rows_in = rows_in.get.get("rows")
    metrics = after_dedup.get
    run.rows_after_dedup = metrics.get("_rows")
    run.nulls_before_fill = _null_profile_frame(spark, metrics, df.columns)
    log.info("clean_table: %s rows in, %s exact copies removed", run.rows_in, run.duplicates_removed)

    filled = handle_missing(kept, order_by=order_by, amount_columns=amount_columns)
    typed = coerce_booleans(normalize_text(coerce_timestamps(filled)))
    before_filter = stage(typed, f"{work}/before_outliers")
    amounts = list(amount_columns) if amount_columns is not None else amount_columns_of(before_filter)
    run.table = filter_outliers_iqr(before_filter, amounts)
    return run
