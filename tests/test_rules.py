"""Small hand-built cases for each rule, including odd rows (nulls, ties, copies, junk)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnlens.functions.rounding import exact_ratio_round, round_half_even
from txnlens.operators import cleaning, features, quality, views
from txnlens.operators.fill import fill_forward_backward
from txnlens.operators.merge import rejected_updates, status_update_upsert
from txnlens.operators.quantiles import exact_quantiles
from txnlens.sources.jdbc import range_predicates


def test_two_place_rounding_ties_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [0.12, 0.38, 2.68, None]


def test_exact_ratio_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (2, 3), (5, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio_round(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.33, 0.67, None, None]


def test_amount_bands_and_log(spark):
    amounts = [None, -5.0, -1.0, 0.0, 0.5, 100.0, 100.01, 1000.0, 10000.0, 10000.01]
    df = spark.createDataFrame([(a,) for a in amounts], "amount_inr double")
    rows = features.derive_features(df).collect()
    bands = [r["amount_category"] for r in rows]
    assert bands == [None, None, None, None, "Small", "Small", "Medium", "Medium", "Large", "Very Large"]
    logs = [r["log_amount"] for r in rows]
    assert logs[0] is None and logs[1] is None and logs[2] is None
    assert math.isclose(logs[5], math.log1p(100.0))


def test_calendar_parts_and_null_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 6, 10, 5),), (dt.datetime(2024, 1, 8, 23, 0),), (None,)], "timestamp timestamp_ntz"
    )
    rows = features.derive_features(df).collect()
    assert [r["day_of_week"] for r in rows] == ["Saturday", "Monday", None]
    assert [r["is_weekend"] for r in rows] == [True, False, False]
    assert [r["hour_of_day"] for r in rows] == [10, 23, None]
    assert [r["quarter"] for r in rows] == [1, 1, None]


def test_age_pair_and_same_bank_with_nulls(spark):
    df = spark.createDataFrame(
        [("18-24", "65+", "A", "A"), (None, "65+", "A", None), ("25-34", "25-34", None, None)],
        "sender_age_group string, receiver_age_group string, sender_bank string, receiver_bank string",
    )
    rows = features.derive_features(df).collect()
    assert [r["age_group_interaction"] for r in rows] == ["18-24_to_65+", None, "25-34_to_25-34"]
    assert [r["same_bank_transfer"] for r in rows] == [True, False, False]


def test_timestamp_text_forms(spark):
    texts = ["2024-03-01 10:15:00", "2024-03-01T10:15:00.123456", "2024-03-01", "31/12/2024 10:15", "2024-02-30 10:00:00",
             "", "not-a-date", " 2024-03-01", "2024-03-01 10:15:00.1234567", None]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = [r[0] for r in cleaning.coerce_timestamps(df).collect()]
    assert got[:3] == [dt.datetime(2024, 3, 1, 10, 15), dt.datetime(2024, 3, 1, 10, 15, 0, 123456), dt.datetime(2024, 3, 1)]
    assert got[3:] == [None] * 7


def test_flag_words(spark):
    words = [" True", "t", "YES", "y", "1", "false", "N/A", "", None, "0", "banana"]
    df = spark.createDataFrame([(w,) for w in words], "fraud_flag string")
    got = [r[0] for r in cleaning.coerce_booleans(df).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False]


def test_normalize_text_unicode_and_idempotent(spark):
    df = spark.createDataFrame([("ios\t",), (" Café ",), (" web\n",), ("a  b",), (None,)], "device_type string")
    once = cleaning.normalize_text(df)
    got = [r[0] for r in once.collect()]
    assert got == ["IOS", "CAFÉ", "WEB", "A  B", None]
    assert [r[0] for r in cleaning.normalize_text(once).collect()] == got


def test_exact_quantiles_match_numpy_over_several_rounds(spark):
    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(5, 2), 2) for _ in range(3000)] + [42.0] * 500 + [float("nan"), None, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, "x", probs, buckets=8)
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    expected = np.quantile(clean, probs)
    assert np.allclose(got, expected, rtol=1e-12, atol=1e-9)


@pytest.mark.parametrize(
    "odd",
    [[math.inf], [-math.inf, math.inf, math.inf], [1.7e308, -1.7e308], [5e-324, 1e-300, -1e-310, 1e300], [0.0, -0.0], [math.inf] * 60],
)
def test_exact_quantiles_end_on_extreme_values(spark, odd):
    values = [float(x) for x in range(-20, 20)] + [0.1, 0.2] + odd
    df = spark.createDataFrame([(v,) for v in values], "amount_inr double")
    values.sort()
    got = exact_quantiles(df, "amount_inr", [i / (len(values) - 1) for i in range(len(values))], buckets=16)
    assert all(math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-9) for g, e in zip(got, values))
    kept = cleaning.filter_outliers_iqr(df, ["amount_inr"])
    assert kept.where(F.abs("amount_inr") < 20).count() >= 40


def test_exact_quantiles_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.5, 0.75]) == [1.75, 3.0, 5.0]
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, "x", [0.5]) == [None]


def test_iqr_fences_example_and_constant_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,), (float("nan"),)], "amount_inr double")
    assert cleaning.iqr_fences(df, "amount_inr") == (-3.125, 9.875)
    assert sorted(r[0] for r in cleaning.filter_outliers_iqr(df).collect()) == [1.0, 2.0, 4.0, 8.0]
    const = spark.createDataFrame([(5.0,)] * 4 + [(None,)], "amount_inr double")
    assert cleaning.filter_outliers_iqr(const).count() == 4


def test_zscore_keeps_all_when_deviation_is_zero(spark):
    const = spark.createDataFrame([(5.0,)] * 3 + [(None,)], "amount_inr double")
    assert cleaning.filter_outliers_zscore(const).count() == 3
    spread = spark.createDataFrame([(float(v),) for v in [10] * 30 + [1000]], "amount_inr double")
    assert 1000.0 not in [r[0] for r in cleaning.filter_outliers_zscore(spread).collect()]


def test_forward_backward_fill_example(spark):
    rows = [(i, v) for i, v in enumerate([None, "a", None, None, "b", None])]
    df = spark.createDataFrame(rows, "k long, v string")
    out = fill_forward_backward(df, ["v"], ["k"], ranges=3).orderBy("k")
    assert [r["v"] for r in out.collect()] == ["a", "a", "a", "a", "b", "b"]


def test_forward_backward_fill_matches_pandas_across_ranges(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice([None, None, None, float(i)]), rnd.choice([None, "x", "y"])) for i in range(400)]
    df = spark.createDataFrame(data, "k long, a double, b string")
    got = fill_forward_backward(df, ["a", "b"], ["k"], ranges=7).orderBy("k").toPandas()
    pdf = pd.DataFrame(data, columns=["k", "a", "b"])
    expected = pdf.ffill().bfill()
    assert got["a"].tolist() == expected["a"].tolist()
    assert got["b"].tolist() == expected["b"].tolist()


def test_fill_leaves_an_all_null_column_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, v timestamp_ntz")
    assert [r["v"] for r in fill_forward_backward(df, ["v"], ["k"]).collect()] == [None, None]


def test_clean_table_records_copies_and_keeps_case_variants(spark, scratch_dir):
    schema = "transaction_id string, timestamp string, amount_inr double, device_type string, fraud_flag string"
    rows = [
        ("t1", "2024-01-01 10:00:00", 100.0, "ios", "True"),
        ("t1", "2024-01-01 10:00:00", 100.0, "ios", "True"),
        ("T1", "2024-01-01 10:00:00", 100.0, " IOS", "True"),
        ("t2", "bad", None, None, None),
        (None, "2024-01-02", 5.0, "web", "false"),
        ("t3", "2024-01-03", 50.0, "web", "N/A"),
        ("t4", "2024-01-04", 150.0, "web", "0"),
        ("t5", "2024-01-05T08:00:00", 75.0, "kaios", "yes"),
    ]
    run = cleaning.clean_table(spark.createDataFrame(rows, schema), work_dir=scratch_dir)
    out = run.table.orderBy("transaction_id", "device_type").collect()
    assert run.duplicates_removed == 1
    assert [r["transaction_id"] for r in out] == ["T1", "T1", "T2", "T3", "T4", "T5"]
    t2 = [r for r in out if r["transaction_id"] == "T2"][0]
    assert t2["timestamp"] is None and t2["device_type"] == "UNKNOWN" and t2["amount_inr"] == 0.0
    assert all(r["fraud_flag"] in (True, False) for r in out)
    nulls = {r["column_name"]: r["null_count"] for r in run.nulls_before_fill.collect()}
    assert nulls["transaction_id"] == 1 and nulls["device_type"] == 1


def test_drop_repeated_ids_keeps_null_ids(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "transaction_id string, v int")
    assert sorted(r["v"] for r in cleaning.drop_repeated_ids(df).collect()) == [3, 4, 5]


def test_rank_with_null_rates_counts_null_as_largest(spark):
    rows = [("A", None), ("B", True), ("B", False), ("C", True), ("C", False), ("D", True)] + [("D", False)] * 9
    df = spark.createDataFrame(rows, "sender_age_group string, fraud_flag boolean")
    out = {r["sender_age_group"]: (r["fraud_rate_percentage"], r["fraud_risk_rank"]) for r in views.sender_age_group(df).collect()}
    assert out == {"A": (None, 1), "B": (50.0, 2), "C": (50.0, 2), "D": (10.0, 4)}


def test_quality_gate_pass_and_fail(spark):
    good = spark.createDataFrame([(i, "x") for i in range(1000)], "id long, s string")
    assert all(r["passed"] for r in quality.quality_gate(good).collect())
    bad = spark.createDataFrame([(1, None)] * 10 + [(2, "x")], "id long, s string")
    res = {r["check_name"]: r for r in quality.quality_gate(bad).collect()}
    assert not res["max_null_percentage"]["passed"] and not res["min_record_count"]["passed"]
    assert math.isclose(res["duplicate_threshold"]["observed"], 9 / 11)


def test_validate_transform_gate(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "id long, s string")
    b = spark.createDataFrame([(1.0, "x")], "id double, s string")
    row = quality.validate_transform(a, b).first()
    assert row["retention_rate"] == 0.5 and row["validation_passed"]
    assert row["data_types_changed"]["id"]["transformed"] == "double"
    empty = quality.validate_transform(a.limit(0), b.limit(0)).first()
    assert empty["retention_rate"] == 0.0 and not empty["validation_passed"]


def _ledger_rows():
    ts = dt.datetime(2024, 1, 1, 10)
    return [("a", "PENDING", ts), ("a", "PENDING", None), ("b", "SUCCESS", ts + dt.timedelta(days=2)), ("c", "PENDING", ts)]


def test_status_upsert_latest_wins_and_laws(spark):
    table = spark.createDataFrame(_ledger_rows(), "transaction_id string, transaction_status string, updated_at timestamp_ntz")
    t = dt.datetime(2024, 1, 2)
    updates_rows = [
        (1, "a", "FAILED", t, None),
        (2, "a", "SUCCESS", t, None),
        (2, "a", "SUCCESS", t, None),
        (3, "b", "REVERSED", t, None),
        (4, "zzz", "FAILED", t, None),
        (5, None, "FAILED", t, None),
    ]
    schema = "update_id long, transaction_id string, new_status string, updated_at timestamp_ntz, reason string"
    updates = spark.createDataFrame(updates_rows, schema)
    merged = status_update_upsert(table, updates)
    got = sorted((r["transaction_id"], r["transaction_status"], r["updated_at"]) for r in merged.collect())
    assert got == sorted([("a", "SUCCESS", t), ("a", "SUCCESS", t), ("b", "SUCCESS", dt.datetime(2024, 1, 3, 10)), ("c", "PENDING", dt.datetime(2024, 1, 1, 10))])
    twice = status_update_upsert(merged, updates)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
    shuffled = spark.createDataFrame(list(reversed(updates_rows)), schema)
    assert sorted(map(tuple, status_update_upsert(table, shuffled).collect())) == sorted(map(tuple, merged.collect()))
    reasons = sorted(r["reject_reason"] for r in rejected_updates(table, updates).collect())
    assert reasons == ["null_transaction_id", "unknown_transaction_id"]


@pytest.mark.parametrize("partitions", [1, 3, 5])
def test_range_predicates_cover_every_value_once(partitions):
    preds = range_predicates("hour_of_day", 0, 24, partitions)
    values = [None, -3, 0, 5, 12, 23, 24, 99]

    def matches(pred: str, v) -> bool:
        if pred == "1=1":
            return True
        expr = pred.replace("hour_of_day", "v").replace("IS NULL", "is None").replace("AND", "and").replace("OR", "or")
        if v is None:
            return "is None" in expr
        return eval(expr.replace(" or v is None", ""), {"v": v})

    for v in values:
        assert sum(matches(p, v) for p in preds) == 1, (v, preds)
