"""The eighteen transaction reports and the fused report suite.

Reports read a cleaned or stored transaction table and summarise it by one or two keys.
Their conventions (unlike the database-style views in ``views``):

* rows whose group key is null are left out;
* ``transaction_count`` counts non-null transaction ids;
* money and rates are doubles rounded to two places with ties to even;
* a report lists its rows by one measure or key, ties broken by the keys.

Each report is a declarative :class:`Report` -- keys, measures and order -- compiled by one
aggregation builder.  :func:`report_suite_aggregate` computes every report in a single scan
with ``GROUPING SETS``; the partial aggregate runs before the shuffle, so only a few hundred
rows per task cross the network whatever the table size, and hot keys (a state or bank that
holds a third of all rows) are combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.rounding import round_half_even
from txnlens.operators.quantiles import exact_quantiles

ID, AMOUNT, FLAG = "transaction_id", "amount_inr", "fraud_flag"

# ---------------------------------------------------------------------------------------------
# Building blocks: group keys, base aggregates and the measures computed from them
# ---------------------------------------------------------------------------------------------

# Keys that are computed rather than read: name -> (expression, input columns)
_DERIVED_KEYS: dict[str, tuple[Callable[[], Column], tuple[str, ...]]] = {
    "month": (lambda: F.month(F.col("timestamp")), ("timestamp",)),
    "same_bank": (
        lambda: F.coalesce(F.col("sender_bank") == F.col("receiver_bank"), F.lit(False)),
        ("sender_bank", "receiver_bank"),
    ),
}

# Base aggregates: name -> (aggregate expression, input columns)
_BASE: dict[str, tuple[Callable[[], Column], tuple[str, ...]]] = {
    "_ids": (lambda: F.count(F.col(ID)), (ID,)),
    "_rows": (lambda: F.count(F.lit(1)), ()),
    "_amt_sum": (lambda: F.sum(F.col(AMOUNT)), (AMOUNT,)),
    "_amt_n": (lambda: F.count(F.col(AMOUNT)), (AMOUNT,)),
    "_fraud_n": (lambda: F.count_if(F.col(FLAG)), (FLAG,)),
    "_fraud_amt": (lambda: F.sum(F.when(F.col(FLAG), F.col(AMOUNT))), (FLAG, AMOUNT)),
}


#: Names of the aggregates that all measures come from; each is a count or a sum, so parts add up.
BASE_AGGREGATES = tuple(_BASE)


def _amount_total() -> Column:
    return F.coalesce(F.col("_amt_sum").cast("double"), F.lit(0.0))


def _fraud_amount_percent() -> Column:
    total = _amount_total()
    fraud = F.col("_fraud_amt").cast("double")
    ratio = F.try_divide(fraud, total) * 100
    return (
        F.when(fraud.isNull() | ((fraud == 0) & (total == 0)), F.lit(0.0))
        .when(total == 0, F.lit(None).cast("double"))
        .otherwise(round_half_even(ratio))
    )


# Measures: output kind -> (expression over base aggregates, base aggregates used)
_MEASURES: dict[str, tuple[Callable[[], Column], tuple[str, ...]]] = {
    "count": (lambda: F.col("_ids"), ("_ids",)),
    "total": (lambda: round_half_even(_amount_total()), ("_amt_sum",)),
    "total_unrounded": (_amount_total, ("_amt_sum",)),
    "mean": (lambda: round_half_even(F.try_divide(F.col("_amt_sum").cast("double"), F.col("_amt_n"))), ("_amt_sum", "_amt_n")),
    "fraud_count": (lambda: F.col("_fraud_n"), ("_fraud_n",)),
    "fraud_rate": (lambda: round_half_even(F.try_divide(F.col("_fraud_n"), F.col("_ids")) * 100), ("_fraud_n", "_ids")),
    "fraud_amount_percent": (_fraud_amount_percent, ("_amt_sum", "_fraud_amt")),
}


@dataclass(frozen=True)
class Report:
    """A grouped report: its keys, its measures as (output name, kind), and its row order."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[tuple[str, str], ...]
    order_by: tuple[str, ...]
    descending: bool

    @property
    def base(self) -> tuple[str, ...]:
        seen: dict[str, None] = {}
        for _, kind in self.measures:
            for b in _MEASURES[kind][1]:
                seen[b] = None
        return tuple(seen)

    @property
    def required_columns(self) -> set[str]:
        cols: set[str] = set()
        for k in self.keys:
            cols.update(_DERIVED_KEYS[k][1] if k in _DERIVED_KEYS else (k,))
        for b in self.base:
            cols.update(_BASE[b][1])
        return cols

    def applies_to(self, df: DataFrame) -> bool:
        return self.required_columns <= set(df.columns)


def _vol(count_name: str = "transaction_count") -> tuple[tuple[str, str], ...]:
    return ((count_name, "count"), ("total_amount", "total"), ("avg_amount", "mean"))


_FRAUD = (("fraud_count", "fraud_count"), ("fraud_rate", "fraud_rate"))

# The grouped reports, in suite order.
REPORTS: tuple[Report, ...] = (
    Report("peak_hours", ("hour_of_day",), _vol(), ("transaction_count",), True),
    Report("day_of_week_trends", ("day_of_week",), _vol(), ("transaction_count",), True),
    Report("weekday_vs_weekend", ("is_weekend",), _vol("total_transactions") + _FRAUD, ("is_weekend",), False),
    Report("monthly_trends", ("month",), _vol(), ("month",), False),
    Report("transaction_type_analysis", ("transaction_type",), _vol() + _FRAUD, ("transaction_type",), False),
    Report("merchant_category_analysis", ("merchant_category",), _vol() + _FRAUD, ("merchant_category",), False),
    Report("transaction_status_analysis", ("transaction_status",), _vol(), ("transaction_status",), False),
    Report("state_wise_analysis", ("sender_state",), _vol() + _FRAUD, ("total_amount",), True),
    Report(
        "fraud_by_age_group",
        ("sender_age_group",),
        (("total_transactions", "count"),) + _FRAUD,
        ("fraud_rate",),
        True,
    ),
    Report(
        "high_risk_merchants",
        ("merchant_category",),
        (
            ("total_transactions", "count"),
            ("fraud_count", "fraud_count"),
            ("total_amount", "total_unrounded"),
            ("fraud_rate", "fraud_rate"),
            ("fraud_amount_percent", "fraud_amount_percent"),
        ),
        ("fraud_rate",),
        True,
    ),
    Report(
        "bank_pair_analysis",
        ("sender_bank", "receiver_bank"),
        (("transaction_count", "count"), ("total_amount", "total")),
        ("transaction_count",),
        True,
    ),
    Report("same_bank_vs_different", ("same_bank",), _vol() + _FRAUD, ("same_bank",), False),
    Report("age_group_interactions", ("sender_age_group", "receiver_age_group"), _vol(), ("transaction_count",), True),
    Report("device_type_analysis", ("device_type",), _vol() + _FRAUD, ("device_type",), False),
    Report("network_type_analysis", ("network_type",), _vol() + _FRAUD, ("network_type",), False),
    Report(
        "device_network_analysis",
        ("device_type", "network_type"),
        (("transaction_count", "count"),) + _FRAUD,
        ("fraud_rate",),
        True,
    ),
)

REPORTS_BY_NAME = {r.name: r for r in REPORTS}

# All eighteen report names in the order they are produced and exported.
REPORT_NAMES = (
    "peak_hours",
    "day_of_week_trends",
    "weekday_vs_weekend",
    "monthly_trends",
    "transaction_type_analysis",
    "merchant_category_analysis",
    "transaction_status_analysis",
    "amount_distribution",
    "state_wise_analysis",
    "fraud_summary",
    "fraud_by_age_group",
    "high_risk_merchants",
    "bank_pair_analysis",
    "same_bank_vs_different",
    "age_group_interactions",
    "device_type_analysis",
    "network_type_analysis",
    "device_network_analysis",
)


def _key_column(name: str) -> Column:
    return _DERIVED_KEYS[name][0]().alias(name) if name in _DERIVED_KEYS else F.col(name)


def _finish(agg: DataFrame, report: Report) -> DataFrame:
    """Drop null keys, compute measures, order rows."""
    not_null = F.lit(True)
    for k in report.keys:
        not_null = not_null & F.col(k).isNotNull()
    out = agg.where(not_null).select(
        *[F.col(k) for k in report.keys],
        *[_MEASURES[kind][0]().alias(name) for name, kind in report.measures],
    )
    first = [F.col(c).desc_nulls_last() if report.descending else F.col(c).asc_nulls_last() for c in report.order_by]
    return out.orderBy(*first, *[F.col(k).asc_nulls_last() for k in report.keys])


def grouped_report(df: DataFrame, report: Report | str) -> DataFrame:
    """Compute one grouped report on a transaction table."""
    report = REPORTS_BY_NAME[report] if isinstance(report, str) else report
    missing = report.required_columns - set(df.columns)
    if missing:
        raise ValueError(f"report {report.name} needs columns {sorted(missing)}")
    agg = df.groupBy(*[_key_column(k) for k in report.keys]).agg(*[_BASE[b][0]().alias(b) for b in report.base])
    return _finish(agg, report)


def fraud_summary(df: DataFrame) -> DataFrame:
    """Three rows (metric, value): all rows, rows flagged as fraud, and their share in percent."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(FLAG)).alias("_fraud_n"))
    return _fraud_summary_rows(agg)


def _fraud_summary_rows(agg: DataFrame) -> DataFrame:
    rate = round_half_even(F.try_divide(F.col("_fraud_n"), F.col("_rows")) * 100)
    rows = F.array(
        F.struct(F.lit("total_transactions").alias("metric"), F.col("_rows").cast("double").alias("value")),
        F.struct(F.lit("fraud_transactions").alias("metric"), F.col("_fraud_n").cast("double").alias("value")),
        F.struct(F.lit("fraud_rate_percent").alias("metric"), rate.cast("double").alias("value")),
    )
    return agg.select(F.inline(rows))


# Labels of the amount summary, in output order.
DISTRIBUTION_LABELS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def amount_distribution(df: DataFrame, column: str = AMOUNT) -> DataFrame:
    """Eight rows (statistic, statistics): count, mean, sample std, min, exact quartiles, max."""
    q1, q2, q3 = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    v = F.col(column).cast("double")
    v = F.when(~F.isnan(v), v)
    stats = df.agg(
        F.count(v).cast("double").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quartiles = {"25%": q1, "50%": q2, "75%": q3}
    entries = []
    for label in DISTRIBUTION_LABELS:
        value = F.lit(quartiles[label]).cast("double") if label in quartiles else F.col(label)
        entries.append(F.struct(F.lit(label).alias("statistic"), value.cast("double").alias("statistics")))
    return stats.select(F.inline(F.array(*entries)))


def report(df: DataFrame, name: str) -> DataFrame:
    """Any of the eighteen reports by name."""
    if name == "fraud_summary":
        return fraud_summary(df)
    if name == "amount_distribution":
        return amount_distribution(df)
    return grouped_report(df, name)


def all_reports(df: DataFrame) -> dict[str, DataFrame]:
    """Every report whose input columns exist, computed separately, keyed by name."""
    out: dict[str, DataFrame] = {}
    for name in REPORT_NAMES:
        if name == "fraud_summary":
            if FLAG in df.columns:
                out[name] = fraud_summary(df)
        elif name == "amount_distribution":
            if AMOUNT in df.columns:
                out[name] = amount_distribution(df)
        elif REPORTS_BY_NAME[name].applies_to(df):
            out[name] = grouped_report(df, name)
    return out


# ---------------------------------------------------------------------------------------------
# The fused suite: one scan, GROUPING SETS, split by grouping_id()
# ---------------------------------------------------------------------------------------------


def _suite_plan(df: DataFrame, reports: Sequence[Report], with_summary: bool):
    keys: list[str] = []
    for r in reports:
        for k in r.keys:
            if k not in keys:
                keys.append(k)
    sets: list[tuple[str, ...]] = []
    for r in reports:
        if r.keys not in sets:
            sets.append(r.keys)
    if with_summary and () not in sets:
        sets.append(())
    base: list[str] = []
    for r in reports:
        for b in r.base:
            if b not in base:
                base.append(b)
    if with_summary:
        for b in ("_rows", "_fraud_n"):
            if b not in base:
                base.append(b)

    def gid(s: tuple[str, ...]) -> int:
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in s)

    return keys, sets, base, gid


def report_suite_aggregate(df: DataFrame, names: Sequence[str] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """One aggregate holding every grouped report (and the fraud summary) of ``df``.

    Returns the aggregate, with a ``_gid`` column telling the grouping sets apart, and the
    ``_gid`` of each report.  Reports whose input columns are absent are left out.
    """
    wanted = REPORT_NAMES if names is None else tuple(names)
    reports = [REPORTS_BY_NAME[n] for n in wanted if n in REPORTS_BY_NAME and REPORTS_BY_NAME[n].applies_to(df)]
    with_summary = "fraud_summary" in wanted and FLAG in df.columns
    keys, sets, base, gid = _suite_plan(df, reports, with_summary)
    inputs: dict[str, None] = {}
    for b in base:
        for c in _BASE[b][1]:
            inputs[c] = None
    prepared = df.select(*[_key_column(k) for k in keys], *[F.col(c) for c in inputs if c not in keys])
    grouped = prepared.groupingSets([list(s) for s in sets], *keys) if keys else prepared.groupBy()
    agg = grouped.agg(*[_BASE[b][0]().alias(b) for b in base], F.grouping_id().alias("_gid") if keys else F.lit(0).alias("_gid"))
    ids = {r.name: gid(r.keys) for r in reports}
    if with_summary:
        ids["fraud_summary"] = gid(())
    return agg, ids


def reports_from_suite(agg: DataFrame, ids: dict[str, int]) -> dict[str, DataFrame]:
    """Split a suite aggregate into the grouped reports and the fraud summary."""
    out: dict[str, DataFrame] = {}
    for name, g in ids.items():
        part = agg.where(F.col("_gid") == g)
        if name == "fraud_summary":  # grouping sets give no total row for an empty table
            part = part.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_rows", "_fraud_n")])
        out[name] = _fraud_summary_rows(part) if name == "fraud_summary" else _finish(part, REPORTS_BY_NAME[name])
    return out


_LONG_ROW_ARRAY = "array<struct<report:string,group_key:string,measure:string,value:double>>"


def _as_text(c: Column, dtype: str) -> Column:
    return c.cast("string") if dtype != "string" else c


def report_suite_long(df: DataFrame) -> DataFrame:
    """Every report over ``df`` in one long table (report, group_key, measure, value).

    ``group_key`` joins the key values as text with ``|``; the fraud summary and the amount
    distribution have no key and carry their label in ``measure``.  Grouped reports come from
    one fused scan; the fraud summary adds a pass over the flag, so that an empty table has one
    too, and the amount distribution the passes of its exact quartiles.
    """
    agg, ids = report_suite_aggregate(df, [n for n in REPORT_NAMES if n != "fraud_summary"])
    return long_form(agg, ids, fraud_summary(df) if FLAG in df.columns else None, amount_distribution(df) if AMOUNT in df.columns else None)


def long_form(agg: DataFrame, ids: dict[str, int], summary: DataFrame | None, distribution: DataFrame | None) -> DataFrame:
    """The grouped reports of a suite aggregate and the two without keys, in one long table."""
    dtypes = dict(agg.dtypes)
    pieces = []
    for name, g in ids.items():
        r = REPORTS_BY_NAME[name]
        present = F.lit(True)
        for k in r.keys:
            present = present & F.col(k).isNotNull()
        group_key = F.concat_ws("|", *[_as_text(F.col(k), dtypes[k]) for k in r.keys])
        entries = [
            F.struct(
                F.lit(name).alias("report"),
                group_key.alias("group_key"),
                F.lit(m).alias("measure"),
                _MEASURES[kind][0]().cast("double").alias("value"),
            )
            for m, kind in r.measures
        ]
        pieces.append(F.when((F.col("_gid") == g) & present, F.array(*entries)))
    empty = F.array().cast(_LONG_ROW_ARRAY)
    rows = F.flatten(F.array(*[F.coalesce(p, empty) for p in pieces]))
    long = agg.select(F.inline(rows))
    if summary is not None:
        summary = summary.select(
            F.lit("fraud_summary").alias("report"),
            F.lit(None).cast("string").alias("group_key"),
            F.col("metric").alias("measure"),
            "value",
        )
        long = long.unionByName(summary)
    if distribution is not None:
        dist = distribution.select(
            F.lit("amount_distribution").alias("report"),
            F.lit(None).cast("string").alias("group_key"),
            F.col("statistic").alias("measure"),
            F.col("statistics").alias("value"),
        )
        long = long.unionByName(dist)
    return long
