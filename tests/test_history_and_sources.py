"""Status history, consolidated sources, record traces, shared views, fraud patterns and fraud scores."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txnlens.operators import fraud_model, views
from txnlens.operators.history import status_history
from txnlens.operators.risk_patterns import ATTRIBUTES, fraud_risk_patterns
from txnlens.plans import jobs, landed
from txnlens.plans.suite_sql import report_suite_statement
from txnlens.sinks import shared_catalog

DATA = os.environ["TEST_DATA_DIR"] + "/sf0.001"


def table(spark, name, folder=DATA):
    return spark.read.parquet(f"{folder}/{name}.parquet")


# ------------------------------------------------------------------------------------ status history

STORED = "transaction_id string, transaction_status string, updated_at timestamp_ntz"
CHANGES = "update_id bigint, transaction_id string, new_status string, updated_at timestamp_ntz"


def at(hour):
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hour)


def test_periods_with_ties_repeats_and_null_statuses(spark):
    # made-up events
    stored = [("a", "PENDING", at(1)), ("a", "PENDING", at(1)), ("a", None, at(1)), ("b", None, at(2)), ("b", "FAILED", at(1)), (None, "FAILED", at(1)), ("c", "SUCCESS", at(5))]
    changes = [(1, "a", "FAILED", at(1)), (2, "a", "PENDING", at(2)), (3, "a", "SUCCESS", at(3)), (4, "a", "FAILED", at(3)), (4, "a", "FAILED", at(3)), (5, "x", "FAILED", at(3)), (6, None, "FAILED", at(3)), (7, "c", "PENDING", at(4))]
    got = status_history(spark.createDataFrame(stored, STORED), spark.createDataFrame(changes, CHANGES))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == 6 and set(rows) == {
        ("a", "FAILED", at(3), None, True),
        ("a", "PENDING", at(1), at(3), False),
        ("b", "FAILED", at(1), at(2), False),
        ("b", None, at(2), None, True),
        ("c", "PENDING", at(4), at(5), False),
        ("c", "SUCCESS", at(5), None, True),
    }


def test_one_id_over_many_ranges_has_no_gaps(spark):
    """One id holds most events, so its periods cross the bounds of many ranges."""
    rng = random.Random(1)
    events = [(i, "hot" if i % 4 else f"t{i}", rng.choice(["SUCCESS", "FAILED"]), at(rng.randrange(5_000))) for i in range(4_000)]
    stored = spark.createDataFrame([(t, "PENDING", at(-1)) for t in {e[1] for e in events}], STORED)
    changes = spark.createDataFrame(events, CHANGES)
    rows = [tuple(r) for r in status_history(stored, changes, ranges=13).orderBy("transaction_id", "valid_from").collect()]
    latest = {(t, when): s for _, t, s, when in events} | {(r[0], at(-1)): "PENDING" for r in stored.collect()}
    expected = []
    for (t, when), status in sorted(latest.items()):
        if not expected or expected[-1][:2] != (t, status):
            expected.append((t, status, when))
    assert [r[:3] for r in rows] == expected
    for row, after in zip(rows, [*rows[1:], (None, None, None)]):
        assert row[3:] == ((after[2], False) if after[0] == row[0] else (None, True))
    assert status_history(stored.limit(0), changes).count() == 0


# ------------------------------------------------------------------------------------ landed records


def test_another_delivery_of_the_same_data_changes_nothing(spark, tmp_path):
    lines, responses = table(spark, "csv_landing"), table(spark, "api_responses")
    once = landed.multi_source_consolidate(spark, lines, responses, str(tmp_path / "once"))
    again = lines.withColumn("file_name", F.concat(F.lit("again/"), "file_name"))
    more = responses.withColumn("response_id", -F.col("response_id") - 1)
    twice = landed.multi_source_consolidate(spark, lines.unionByName(again), responses.unionByName(more), str(tmp_path / "twice"))
    rows = [tuple(r) for r in once.table.collect()]
    assert rows and sorted(rows, key=repr) == sorted(map(tuple, twice.table.collect()), key=repr)
    ids = [r[0] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    assert set(ids).isdisjoint(r["transaction_id"] for r in once.contradicting.collect())


def test_contradicting_ids_are_set_aside(spark, tmp_path):
    # made-up records: T2 comes twice with different banks, T1 twice with the same values but for case
    header = "transaction_id,timestamp,sender_bank,amount_inr,fraud_flag"
    lines = [header, "T1,2024-01-01,Alpha,5,True", "T2,2024-01-01,Alpha,5,", "T3,2024-01-01,Beta,5,", ",2024-01-01,Beta,5,"]
    lines = spark.createDataFrame([("f.csv", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no bigint, line string")
    body = '[{"transaction_id": "t1", "timestamp": "2024-01-01", "sender_bank": "ALPHA ", "amount_inr": "5.0", "fraud_flag": true}, {"transaction_id": "T2", "timestamp": "2024-01-01", "sender_bank": "Beta", "amount_inr": 5}]'
    responses = spark.createDataFrame([(1, 200, body), (2, 503, "busy")], "response_id bigint, http_status int, body string")
    found = landed.multi_source_consolidate(spark, lines, responses, str(tmp_path))
    assert sorted((r["transaction_id"], r["sender_bank"], r["fraud_flag"]) for r in found.table.collect()) == [("T1", "ALPHA", True), ("T3", "BETA", False)]
    assert sorted((r["transaction_id"], r["sender_bank"]) for r in found.contradicting.collect()) == [("T2", "ALPHA"), ("T2", "BETA")]
    assert [r["response_id"] for r in spark.read.parquet(f"{tmp_path}/quarantine/responses").collect()] == [2]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_as_many_records_are_loaded_as_the_export_has_rows(spark, tmp_path, folder):
    lines = table(spark, "csv_landing", f"{DATA}/../{folder}")
    trace = landed.landed_record_trace(lines, str(tmp_path / "trace"))
    outcomes = Counter(r["outcome"] for r in trace.collect())
    assert sum(outcomes.values()) == lines.count() == trace.select("file_name", "line_no").distinct().count()
    assert outcomes["loaded"] == jobs.csv_clean_enrich_export(spark, lines, str(tmp_path / "export")).count()
    assert set(outcomes) <= {"header", "malformed", "duplicate", "missing_key", "outlier", "loaded"}


def test_outcomes_of_single_records(spark, tmp_path):
    records = [("b.csv", 1, "transaction_id,timestamp,amount_inr"), ("b.csv", 2, "T1,2024-01-01,6"), ("b.csv", 3, "T2,soon,"), ("b.csv", 4, '"T3'), ("b.csv", 5, "NA,2024-01-01,5")]
    records += [("a.csv", 1, "amount_inr,timestamp,transaction_id"), ("a.csv", 2, "6,2024-01-01,T1"), ("a.csv", 3, "Infinity,2024-01-01,T4")]
    records += [("a.csv", 4 + i, f"{i % 3},2024-01-01,U{i}") for i in range(20)]
    lines = spark.createDataFrame(records, "file_name string, line_no bigint, line string")
    got = {(r["file_name"], r["line_no"]): (r["transaction_id"], r["outcome"]) for r in landed.landed_record_trace(lines, str(tmp_path)).collect()}
    assert got["a.csv", 1] == (None, "header") and got["a.csv", 2] == ("T1", "outlier")
    assert [got["b.csv", i] for i in range(2, 6)] == [("T1", "duplicate"), ("T2", "loaded"), (None, "malformed"), (None, "missing_key")]
    assert got["a.csv", 3] == ("T4", "outlier")


# ------------------------------------------------------------------------------------ shared views


def test_other_sessions_see_only_the_newest_data(spark, tmp_path):
    ledger = table(spark, "ledger")
    for i, rows in enumerate((ledger, ledger.where("sender_state = 'Velmora'"), ledger.drop("updated_at"))):
        shared_catalog.refresh_shared_dashboards(rows, str(tmp_path / str(i)), database="test_dashboards")
        reader = spark.newSession()
        assert reader.table("test_dashboards.transactions").count() == rows.count()
        for name, view in views.DASHBOARD_VIEWS.items():
            expected = view(rows)
            assert_same_rows(reader.table(f"test_dashboards.{name}"), expected.columns, [tuple(r) for r in expected.collect()])
    long = shared_catalog.read_shared_dashboards(spark, str(tmp_path), database="test_dashboards")
    assert long.where("view_name = 'peak_hours'").agg(F.sum("value")).first()[0] == ledger.count()
    assert long.where("view_name != 'device_network_usage' AND key_2 IS NOT NULL").count() == 0


# ------------------------------------------------------------------------------------ reports as SQL


def test_suite_statement_on_few_and_no_rows(spark):
    """The statement gives the same rows in both engines, whatever quartiles fall between."""
    ledger = table(spark, "ledger")
    for n in (0, 1, 2, 6):
        rows = ledger.limit(n)
        rows.createOrReplaceTempView("few_rows")
        few_rows = rows.toArrow()  # DuckDB finds the table by this name
        expected = duckdb.sql(report_suite_statement("few_rows"))
        found = spark.sql(report_suite_statement("few_rows"))
        assert len(few_rows) == n and found.count() >= 11
        assert_same_rows(found, expected.columns, expected.fetchall())
    assert spark.sql(report_suite_statement("few_rows").replace("few_rows", "(SELECT * FROM few_rows LIMIT 0)")).count() == 11


# ------------------------------------------------------------------------------------ fraud


def test_patterns_equal_brute_force_at_the_limits(spark):
    """Few rows, so that many patterns reach the limits exactly; made-up values."""
    rng = random.Random(2)
    rows = [tuple(rng.choice(["x", "y", None]) for _ in ATTRIBUTES[:9]) + (rng.choice([1, 2, None]), rng.choice([5.0, 500.0, None]), rng.random() < 0.2 or None) for _ in range(200)]
    schema = ", ".join(f"{c} string" for c in ATTRIBUTES[:9]) + ", hour_of_day int, amount_inr double, fraud_flag boolean"
    found = {tuple(r)[:11]: tuple(r)[11:] for r in fraud_risk_patterns(spark.createDataFrame(rows, schema), min_share=0.05, min_lift=1.25).collect()}
    band = {5.0: "Small", 500.0: "Medium", None: None}
    n, frauds = Counter(), Counter()
    for *values, amount, fraud in rows:
        values.append(band[amount])
        for size in (1, 2, 3):
            for places in itertools.combinations(range(11), size):
                if all(values[p] is not None for p in places):
                    pattern = tuple(v if i in places else None for i, v in enumerate(values))
                    n[pattern] += 1
                    frauds[pattern] += bool(fraud)
    total = sum(bool(r[-1]) for r in rows)
    expected = {p: (c, frauds[p]) for p, c in n.items() if frauds[p] and c >= 10 and 4 * frauds[p] * 200 >= 5 * total * c}
    assert {p: v[:2] for p, v in found.items()} == expected
    assert all(abs(v[3] - v[1] / v[0] * 200 / total) < 1e-9 for v in found.values())
    assert fraud_risk_patterns(spark.createDataFrame(rows, schema).withColumn("fraud_flag", F.lit(False))).count() == 0


def test_fraud_scores_rank_and_ignore_what_is_known_later(spark, tmp_path):
    ledger, cutoff = table(spark, "ledger", f"{DATA}/../sf0.1"), dt.datetime(2024, 10, 1)
    scored = fraud_model.fraud_scores(ledger, cutoff, str(tmp_path / "all"))
    assert scored.count() == ledger.where(F.col("timestamp") >= F.lit(cutoff)).count() and scored.where("fraud_score IS NULL OR fraud_score NOT BETWEEN 0 AND 1").count() == 0
    quality = spark.read.parquet(str(tmp_path / "all/quality")).first()
    assert quality["ranking_quality"] > 0.55 and abs(quality["mean_score"] / quality["fraud_share"] - 1) < 0.3

    later = ledger.where("timestamp >= '2024-12-30'")
    changed = later.withColumns({"transaction_id": F.lit("x"), "fraud_flag": F.lit(None).cast("boolean"), "transaction_status": F.lit("x"), "updated_at": F.lit(None).cast("timestamp_ntz")})
    model = str(tmp_path / "all/model")
    scores = [sorted(r["fraud_score"] for r in fraud_model.score(df, model).collect()) for df in (later, changed)]
    assert scores[0] and scores[0] == scores[1]


@pytest.mark.parametrize(("flag", "score"), [(True, 1.0), (False, 0.0), (None, 0.0)])
def test_fraud_scores_of_alike_or_missing_labels(spark, tmp_path, flag, score):
    ledger = table(spark, "ledger").withColumn("fraud_flag", F.lit(flag).cast("boolean"))
    scores = fraud_model.fraud_scores(ledger, dt.datetime(2024, 10, 1), str(tmp_path)).select("fraud_score").distinct().collect()
    assert [r[0] for r in scores] == [score]
